"""Entry point for ``python -m tollwake`` and ``spark-submit``."""

from tollwake.cli import main

if __name__ == "__main__":
    main()

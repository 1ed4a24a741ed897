"""All jobs and analyses, exposed as functions that take ``(spark, data_dir)``.

``data_dir`` is a directory of input tables (see ``Dataset``). Queries that don't need a specific trip table also
accept the root of a built lakehouse, and read its silver table instead of cleaning again. Queries never write to
``data_dir``: any output tables go to a new directory under ``spark.checkpoint.dir``.

Where a query can be expressed in plain SQL, a constant next to it holds the DuckDB reference SQL, and the tests
compare the two results.
"""

"""A Spark lakehouse for analyzing taxi demand before and after a congestion toll.

``sources`` reads and writes data, ``functions`` provides column expressions, ``operators`` and
``models`` are DataFrame transformations, ``plans`` and ``streaming`` are the jobs that maintain
the bronze, silver and gold layers, and ``queries`` runs each of these on a directory of tables.
"""

__version__ = "0.2.0"

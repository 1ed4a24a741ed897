"""DataFrame-to-DataFrame transformations.

By convention, a ``raw`` argument holds uncleaned rows in the unified schema, ``trips`` holds silver rows,
and ``daily`` holds pickup counts per zone and day from ``metrics.count_daily_trips``.
"""

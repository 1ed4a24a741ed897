"""Statistical models of demand, duration and fees.

Each model first aggregates trips to counts or sums per zone, route, day or hour, so the cost of fitting
doesn't grow with the number of trips.
"""

"""General DataFrame operators: key-set joins, labelled cubes, sampling,
per-group limits, exact quantiles and connected components.

They take column names and know nothing about shops or products.
"""

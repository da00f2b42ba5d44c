"""Batch analytics for marketplace order data on Spark.

The library loads raw marketplace tables (orders, customers, items, payments, reviews,
products, sellers, category names, geolocation), stages them, checks their quality and
derives analysis tables: an order mart, recency-frequency-monetary (RFM) values, rule-based
customer segments, a delivery-delay mart, profiles, reports and K-Means customer clusters.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans each result as
one query; only loaders, writers and model fits start Spark jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""Retail sales warehouse on Spark.

The package loads raw online-shop extracts into a validated, normalised store,
builds a snowflake warehouse from the store incrementally (surrogate keys, a
calendar, a versioned customer dimension, order-line and daily facts), and
answers sales, product, customer, status and payment reports with exact
decimal arithmetic.  Every step is a DataFrame transformation; tables are
published as versioned sets so readers never see a half-written layer.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

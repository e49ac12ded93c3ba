"""spendlens: advertising-performance analytics on Spark.

Loads daily, ad-level metrics landed from a paginated ads API, validates and
upserts them into a date-partitioned fact table, and keeps daily, weekly and
per-campaign rollups with click-through rate and cost per click. Reports,
dashboard figures and a report registry are plain DataFrame operations.
"""

__version__ = "0.1.0"

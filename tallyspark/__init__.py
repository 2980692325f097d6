"""tallyspark: retail-sales and film-rental data jobs written for Apache Spark.

The package ingests daily sales from a paged HTTP API and from file drops,
refines them through bronze, silver and gold tables, and answers ranking,
revenue, inventory, graph and streaming questions over a film-rental store.
Every job is a DataFrame or Spark SQL plan; no table data is collected to the driver.
"""

__all__ = ["session", "schemas"]

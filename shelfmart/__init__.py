"""shelfmart: a Spark-native engine for retail price observations.

It turns fetched shop pages and exported feed files into typed price
observations, stages them as partitioned Parquet, maintains an insert-only
star schema of daily prices (brand, category and calendar dimensions) and
checks that schema's integrity.  Every operator is a DataFrame -> DataFrame
or Column -> Column function; the jobs in ``shelfmart.plans`` compose them.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "extract"]

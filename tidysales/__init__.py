"""tidysales: turn spreadsheet fuel-sales reports into tidy monthly time series with Spark.

Workbooks arrive with one row per product, year, region and state and one column per
month.  The library lands their rows as dated raw Parquet snapshots, unpivots the month
columns into a long table with real dates, publishes it as SQL tables, and offers the
lineage, quality and time-series reports a data team runs on top of it.

Every operator is a function of DataFrames or Columns; nothing runs on import and the
library never creates a SparkSession.
"""

__all__ = ["config"]

"""Joins against a small side that is stored first.

A broadcast join ships the small side to every executor and avoids shuffling the large one,
which also sidesteps skew on a hot key.  It is only safe when the small side is known to be
small.  The planner knows the size in bytes of a stored table, but not that of a side derived
from other tables, such as chosen runs or distinct labels.  So a derived side is written to the
shared folder once and read back: Spark then broadcasts it when it is under
`spark.sql.autoBroadcastJoinThreshold`, before the large side is shuffled, and shuffles both
sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidysales.sinks.storage import run_folder


def stored_side(small: DataFrame) -> DataFrame:
    """The same rows, written under the shared folder and read back."""
    spark = small.sparkSession
    path = f"{run_folder(spark, 'join-side')}/rows"
    small.write.parquet(path)
    return spark.read.schema(small.schema).parquet(path)

"""What was known when: landings of workbooks as periods of validity, and sales as each month's end saw them.

A workbook's landing holds until its next one.  These periods are worked out on the landings alone, which are
few, and meet the raw rows in one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidysales.config import MONTH_COLUMNS, SHEET_IDS, TOTAL_COLUMN
from tidysales.functions.dates import year_month_date
from tidysales.operators.joins import stored_side
from tidysales.operators.lineage import TRIPLE, chosen_committed_runs, rows_of_runs
from tidysales.operators.quality import label_dictionary

SHEET_COLUMNS = (*SHEET_IDS, *MONTH_COLUMNS, TOTAL_COLUMN)


def landing_periods(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Each committed landing that has rows: run_id, its workbook and day, its number there, and the day of the next one."""
    chosen = stored_side(chosen_committed_runs(runs))
    landed = rows_of_runs(raw.select("run_id", *TRIPLE), chosen).distinct()
    order = Window.partitionBy("dataset", "source_file").orderBy("ingest_date")
    numbered = landed.withColumns({"number": F.row_number().over(order), "next_date": F.lead("ingest_date").over(order)})
    return stored_side(numbered)


def snapshot_validity_history(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Every distinct sheet row of a workbook once per unbroken run of landings that hold it, with that period.

    valid_to is the day of the first landing without the row, NULL while it stands.  A row's landings
    are gathered as a set, at most one entry per landing day of its workbook, and cut where a number is missing.
    """
    landed = raw.join(landing_periods(raw, runs), on=["run_id", *TRIPLE])
    held = landed.groupBy("dataset", "source_file", *SHEET_COLUMNS).agg(
        F.array_sort(F.collect_set(F.struct("number", "ingest_date", "next_date"))).alias("held")
    )
    starts = F.filter("held", lambda x, i: (i == 0) | (F.col("held")[F.greatest(i - 1, F.lit(0))]["number"] != x["number"] - 1))
    last = F.size("held") - 1
    ends = F.filter("held", lambda x, i: (i == last) | (F.col("held")[F.least(i + 1, last)]["number"] != x["number"] + 1))
    periods = held.select("dataset", "source_file", *SHEET_COLUMNS, F.explode(F.arrays_zip(starts.alias("a"), ends.alias("b"))).alias("p"))
    return periods.select(
        "dataset", "source_file", *SHEET_COLUMNS, F.col("p.a.ingest_date").alias("valid_from"), F.col("p.b.next_date").alias("valid_to")
    )


def sales_vintages(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """National volume of every product and sales month as it was known at each month's end.

    A month's end counts when its month has a landing of either dataset; the list of them, one per calendar
    month, is read first.  Landings that no month's end sees are never read.  Volumes are summed per
    landing, product and year before they are copied to the month ends that the landing holds for.  A month's
    end sees one landing of a workbook, so the sums with a volume are the workbooks, and no name is kept
    to tell them apart.
    """
    landings = landing_periods(raw, runs)
    month_ends = [r[0] for r in landings.select(F.last_day("ingest_date")).distinct().orderBy(F.last_day("ingest_date")).collect()]
    listed = F.array(*[F.lit(d) for d in month_ends]) if month_ends else F.array().cast("array<date>")
    seen = F.filter(listed, lambda d: (d >= F.col("ingest_date")) & (F.col("next_date").isNull() | (d < F.col("next_date"))))
    landings = stored_side(landings.withColumn("seen", seen).where(F.size("seen") > 0))

    keys = stored_side(label_dictionary(raw.select("COMBUSTIVEL").distinct(), "COMBUSTIVEL", "product_key"))
    landed = raw.join(landings.select("run_id", *TRIPLE, "seen"), on=["run_id", *TRIPLE]).join(keys, on="COMBUSTIVEL", how="left")
    landed = landed.where(year_month_date(F.col("ANO"), F.lit(1)).isNotNull())
    sums = landed.groupBy("dataset", "source_file", "seen", "product_key", "ANO").agg(*[F.sum(m).alias(m) for m in MONTH_COLUMNS])
    known = sums.withColumn("as_of", F.explode("seen")).groupBy("dataset", "product_key", "ANO", "as_of").agg(
        *[F.struct(F.lit(i).alias("month"), F.sum(m).alias("volume"), F.count(m).alias("workbooks")).alias(m) for i, m in enumerate(MONTH_COLUMNS, start=1)]
    )
    totals = known.select("dataset", "product_key", "ANO", "as_of", F.inline(F.array(*MONTH_COLUMNS))).where(F.col("volume").isNotNull())
    series = ("dataset", "product_key", "year_month")
    totals = totals.select(
        "dataset", "product_key", year_month_date(F.col("ANO"), F.col("month")).alias("year_month"), "as_of", "volume", "workbooks"
    )
    place = F.array_position(listed, F.col("as_of")).cast("int")
    before = Window.partitionBy(*series).orderBy("place").rangeBetween(-1, -1)
    return totals.withColumn("place", place).withColumn("previous_volume", F.max("volume").over(before)).drop("place")

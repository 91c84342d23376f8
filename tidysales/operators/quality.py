"""Data-quality reports over raw and curated rows.

All are single-pass aggregations or projections.  Comparisons against the fixed, small
state lookup broadcast it after a size check; label normalisation that needs Python runs
on the distinct labels after aggregation, not on raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidysales.config import MONTH_COLUMNS, RAW_IDS_AND_LANDING
from tidysales.functions.text import fold_text, label_key

REASON_NULL_YEAR = "null_year"
REASON_BAD_YEAR = "bad_year"
REASON_NEGATIVE = "negative_volume"
REASON_BLANK_LABEL = "blank_label"


def month_sum(months=MONTH_COLUMNS) -> Column:
    """Sum of the non-NULL month cells, left to right; NULL when all are NULL."""
    parts = [F.coalesce(F.col(m), F.lit(0.0)) for m in months]
    total = reduce(lambda a, b: a + b, parts)
    return F.when(F.coalesce(*[F.col(m) for m in months]).isNotNull(), total)


def total_mismatch_report(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Raw rows whose TOTAL disagrees with the sum of their month cells (each copy reported)."""
    rows = raw.select(*RAW_IDS_AND_LANDING, "TOTAL", month_sum().alias("month_sum"))
    total, msum = F.col("TOTAL"), F.col("month_sum")
    one_missing = total.isNull() != msum.isNull()
    differ = total.isNotNull() & msum.isNotNull() & (F.abs(total - msum) > tolerance)
    return rows.where(one_missing | differ).withColumn("difference", total - msum)


def _blank(c: Column) -> Column:
    return c.isNull() | ~c.rlike(r"(?U)\S")


def _faults() -> dict[str, Column]:
    """Each reason that makes a raw row unfit for the curated table, with its test (never NULL)."""
    ano = F.col("ANO")
    negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(m) < 0, F.lit(False)) for m in MONTH_COLUMNS])
    blank = _blank(F.col("COMBUSTIVEL")) | _blank(F.col("REGIAO")) | _blank(F.col("ESTADO"))
    return {
        REASON_BAD_YEAR: F.coalesce((ano < 1000) | (ano > F.year("ingest_date")), F.lit(False)),
        REASON_BLANK_LABEL: blank,
        REASON_NEGATIVE: negative,
        REASON_NULL_YEAR: ano.isNull(),
    }


def quarantine_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fit rows with all raw columns, quarantined rows with all raw columns plus their sorted reasons)."""
    faults = _faults()
    unfit = reduce(lambda a, b: a | b, faults.values())
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in sorted(faults.items())]))
    return raw.where(~unfit), raw.where(unfit).withColumn("reasons", reasons)


def quarantine_report(bad: DataFrame) -> DataFrame:
    return bad.select(*RAW_IDS_AND_LANDING, "reasons")


def duplicate_wide_rows(raw: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (NULL equal to NULL), with their size."""
    cols = raw.columns
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def natural_key_conflicts(curated: DataFrame) -> DataFrame:
    """Keys of the long table held by two or more rows, with the spread of their volumes."""
    rows = curated.where(F.col("year_month").isNotNull())
    return (
        rows.groupBy("dataset", "year_month", "uf", "product")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("volume").alias("distinct_volumes"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
            F.count(F.when(F.col("volume").isNull(), 1)).alias("null_volumes"),
        )
        .where(F.col("rows") > 1)
    )


def null_cell_profile(raw: DataFrame) -> DataFrame:
    """Per dataset and day: rows, NULL month cells, NULL totals, all-blank rows, NULL years."""
    null_cells = reduce(lambda a, b: a + b, [F.col(m).isNull().cast("int") for m in MONTH_COLUMNS])
    all_blank = F.coalesce(*[F.col(m) for m in MONTH_COLUMNS]).isNull()
    return raw.groupBy("dataset", "ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(null_cells).cast("bigint").alias("null_cells"),
        F.count(F.when(F.col("TOTAL").isNull(), 1)).alias("null_totals"),
        F.count(F.when(all_blank, 1)).alias("empty_rows"),
        F.count(F.when(F.col("ANO").isNull(), 1)).alias("null_years"),
    )


def state_lookup(states: DataFrame) -> DataFrame:
    """The state table keyed by folded name: state_key, estado, uf, regiao."""
    return states.select(fold_text(F.col("estado")).alias("state_key"), "estado", "uf", "regiao")


def state_dictionary(labels: DataFrame, label: str, states: DataFrame) -> DataFrame:
    """Distinct state labels as written, each with its matched state (inner: unmatched drop out).

    Folding runs once per distinct label, not once per row.  Columns: the label column,
    estado, uf_code, regiao.
    """
    distinct = labels.select(label).where(F.col(label).isNotNull()).distinct()
    keyed = distinct.withColumn("state_key", fold_text(F.col(label)))
    lookup = state_lookup(states).select("state_key", "estado", F.col("uf").alias("uf_code"), "regiao")
    return keyed.join(lookup, on="state_key").drop("state_key")


def label_dictionary(labels: DataFrame, label: str, key: str = "label_key") -> DataFrame:
    """Distinct labels as written, each with its label key (NFC, spaces squeezed, upper case).

    The Python NFC step runs once per distinct label.
    """
    distinct = labels.select(label).where(F.col(label).isNotNull()).distinct()
    return distinct.withColumn(key, label_key(F.col(label)))


def region_state_mismatch(raw: DataFrame, states: DataFrame) -> DataFrame:
    """(ESTADO, REGIAO) pairs whose state is unknown or whose region is not that state's."""
    pairs = raw.groupBy("ESTADO", "REGIAO").agg(F.count(F.lit(1)).alias("rows"))
    keyed = pairs.withColumn("state_key", fold_text(F.col("ESTADO")))
    lookup = state_lookup(states).select("state_key", F.col("regiao").alias("expected_regiao"))
    matched = keyed.join(lookup, on="state_key", how="left")
    unknown = F.col("expected_regiao").isNull()
    wrong = ~unknown & (F.col("REGIAO").isNull() | (fold_text(F.col("REGIAO")) != F.col("expected_regiao")))
    issue = F.when(unknown, F.lit("unknown_state")).when(wrong, F.lit("wrong_region"))
    return matched.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "ESTADO", "REGIAO", "issue", "expected_regiao", "rows"
    )


def label_normalization_catalog(raw: DataFrame) -> DataFrame:
    """Every distinct product and state label as written, its label key, count and variants."""
    products = raw.where(F.col("COMBUSTIVEL").isNotNull()).groupBy(F.col("COMBUSTIVEL").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("kind", F.lit("product"))
    states = raw.where(F.col("ESTADO").isNotNull()).groupBy(F.col("ESTADO").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("kind", F.lit("state"))
    labels = products.unionByName(states).withColumn("label_key", label_key(F.col("label")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("kind", "label_key"))
    return labels.select("kind", "label", "label_key", "rows", variants.alias("variants"))

"""Unpivot wide sheets into long monthly rows, and pivot them back.

Spark's `DataFrame.unpivot` plans as a single `Expand` node inside whole-stage codegen:
no shuffle, no Python, and NULL cells are kept (SQL UNPIVOT would drop them).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidysales.config import LOWER_IDS, MONTH_COLUMNS, SHEET_IDS, UNIT
from tidysales.functions.dates import load_timestamp, month_lookup, month_number, year_month_date
from tidysales.operators.columns import drop_total, lowercase_columns


class SheetShapeError(ValueError):
    """A wide sheet lacks identifiers or measures, or its measures are not numeric."""


def _c(name: str) -> Column:
    """Column by exact name, even when it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def unpivot_months(wide: DataFrame, months: Sequence[str] = MONTH_COLUMNS) -> DataFrame:
    """One row per wide row and named month column: identifiers, `mes` (lower case), `volume`.

    Only the named month columns are measures; TOTAL and landing columns are ignored.
    """
    ids = [_c(c).alias(c.lower()) for c in SHEET_IDS]
    values = [_c(m).cast("double").alias(m.lower()) for m in months]
    return wide.select(*ids, *values).unpivot(
        list(LOWER_IDS), [m.lower() for m in months], "mes", "volume"
    )


def unpivot_dynamic(wide: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Unpivot every column that is not an identifier, however many there are.

    Measures are found from the schema, so reordered or added columns need no code change.
    Integer measures are widened to double; a text measure is an error.
    """
    names = wide.columns
    missing = [i for i in ids if i not in names]
    if missing:
        raise SheetShapeError(f"identifier columns missing: {missing}")
    measures = [c for c in names if c not in ids]
    if not measures:
        raise SheetShapeError("the sheet has no measure columns")
    types = dict((f.name, f.dataType) for f in wide.schema.fields)
    bad = [m for m in measures if not isinstance(types[m], NumericType)]
    if bad:
        raise SheetShapeError(f"measure columns are not numeric, so they have no common type: {bad}")
    projected = wide.select(*[_c(i) for i in ids], *[_c(m).cast("double").alias(m) for m in measures])
    return projected.unpivot([_c(i) for i in ids], [_c(m) for m in measures], "mes", "volume")


def sheet_to_long(
    wide: DataFrame,
    created_at: _dt.datetime | Column | None = None,
    ids: Sequence[str] = LOWER_IDS,
    months: dict[str, int] | None = None,
    unit: str = UNIT,
) -> DataFrame:
    """Wide sheet to the curated long table (year_month, uf, product, unit, volume, created_at).

    Drops TOTAL in any case, lower-cases the headers, unpivots every remaining measure, maps
    the measure name to a month (an unknown name gives a NULL year_month), and stamps every
    row with one load time.  REGIAO is required but not returned.
    """
    tidy = lowercase_columns(drop_total(wide))
    unpivoted = unpivot_dynamic(tidy, ids).withColumn(
        "month", month_number(F.col("mes"), months or month_lookup())
    )
    stamp = created_at if isinstance(created_at, Column) else load_timestamp(created_at)
    return unpivoted.select(
        year_month_date(F.col("ano"), F.col("month")).alias("year_month"),
        F.col("estado").alias("uf"),
        F.col("combustivel").alias("product"),
        F.lit(unit).alias("unit"),
        F.col("volume"),
        stamp.alias("created_at"),
    )


def raw_to_long(
    raw: DataFrame,
    keep: Sequence[str] = (),
    created_at: _dt.datetime | Column | None = None,
    with_created_at: bool = True,
    months: Sequence[str] = MONTH_COLUMNS,
    unit: str = UNIT,
) -> DataFrame:
    """Raw wide rows to long rows, keeping landing columns such as dataset or ingest_date.

    The twelve named month columns are the measures (months 1..12 in order); this is the
    fixed-schema form used on the landed raw table, whose schema also carries landing columns.
    """
    ids = list(keep) + list(SHEET_IDS)
    numbered = [_c(m).cast("double").alias(str(i)) for i, m in enumerate(months, start=1)]
    long = raw.select(*[_c(c) for c in ids], *numbered).unpivot(
        ids, [str(i) for i in range(1, len(months) + 1)], "month", "volume"
    )
    cols = [F.col(k) for k in keep] + [
        year_month_date(F.col("ANO"), F.col("month").cast("int")).alias("year_month"),
        F.col("ESTADO").alias("uf"),
        F.col("COMBUSTIVEL").alias("product"),
        F.lit(unit).alias("unit"),
        F.col("volume"),
    ]
    if with_created_at:
        stamp = created_at if isinstance(created_at, Column) else load_timestamp(created_at)
        cols.append(stamp.alias("created_at"))
    return long.select(*cols)


def long_to_wide(long: DataFrame, keys: Sequence[str] = ("dataset", "uf", "product")) -> DataFrame:
    """Rebuild wide yearly rows (one column per month plus total) from long rows.

    Sums of non-NULL volume per key, year and month; repeated keys add up.  A month with no
    non-NULL volume is NULL, and total is NULL when all twelve are NULL.  Conditional sums in
    one aggregation avoid the extra distinct-values job of `pivot` without a value list.
    """
    rows = long.where(F.col("year_month").isNotNull()).select(
        *[F.col(k) for k in keys],
        F.year("year_month").cast("int").alias("ano"),
        F.month("year_month").alias("m"),
        F.col("volume"),
    )
    aggs = [
        F.sum(F.when(F.col("m") == i, F.col("volume"))).alias(name)
        for i, name in enumerate(MONTH_COLUMNS, start=1)
    ]
    wide = rows.groupBy(*keys, "ano").agg(*aggs)
    parts = [F.coalesce(F.col(m), F.lit(0.0)) for m in MONTH_COLUMNS]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    any_month = F.coalesce(*[F.col(m) for m in MONTH_COLUMNS]).isNotNull()
    return wide.withColumn("total", F.when(any_month, total))

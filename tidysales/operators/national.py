"""National figures over state codes and normalised product labels, from several kinds of reports.

Every report first sums its long rows per label as written; labels are then normalised once each
(`with_codes`), and a second aggregation merges their variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysales.config import LEGACY_MONTH_COLUMNS
from tidysales.functions.dates import month_lookup
from tidysales.operators.aggregates import monthly_by_code, valued, with_codes, written_labels
from tidysales.operators.joins import stored_side
from tidysales.operators.reshape import sheet_to_long


def market_concentration(current_long: DataFrame, states: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Per dataset, state, product and year: the reporting agents, the leading one, and how concentrated they are.

    Each workbook is one agent.  Agents whose volume in a market is not positive are left out; hhi is the sum
    of the squared shares of the others.  Of equal leaders the alphabetically first counts.
    """
    written = ("dataset", "uf", "product", "source_file")
    sums = valued(current_long).groupBy(*written, F.year("year_month").cast("int").alias("ano")).agg(F.sum("volume").alias("volume"))
    market = ("dataset", "uf_code", "product_key", "ano")
    agents = with_codes(sums, states, current_long if labels is None else labels)
    agents = agents.groupBy(*market, "source_file").agg(F.sum("volume").alias("volume")).where("volume > 0")
    totals = agents.groupBy(*market).agg(
        F.count(F.lit(1)).alias("agents"),
        F.sum("volume").alias("total"),
        F.sum(F.col("volume") * F.col("volume")).alias("squares"),
        F.min(F.struct((-F.col("volume")).alias("less"), "source_file")).alias("first"),
    )
    return totals.select(
        *market, "agents", F.col("total").alias("volume"), F.col("first.source_file").alias("leader"),
        (-F.col("first.less") / F.col("total")).alias("leader_share"), (F.col("squares") / (F.col("total") * F.col("total"))).alias("hhi"),
    )


def unified_sales_history(current_long: DataFrame, legacy: DataFrame, states: DataFrame) -> DataFrame:
    """One volume per state, product and month: from the current landings where they have any, else from the old sheets.

    Both datasets of the current landings count together.  Repeated rows add up within their source.
    """
    old = sheet_to_long(legacy, ids=("source_file", "combustivel", "ano", "regiao", "estado"), months=month_lookup(LEGACY_MONTH_COLUMNS))
    written = ("year_month", "uf", "product")
    sums = [
        valued(rows).groupBy(*written).agg(F.sum("volume").alias(name))
        for name, rows in (("current", current_long), ("legacy", old))
    ]
    both = stored_side(sums[0].unionByName(sums[1], allowMissingColumns=True))
    merged = with_codes(both, states, both).groupBy("uf_code", "product_key", "year_month").agg(
        F.sum("current").alias("current"), F.sum("legacy").alias("legacy")
    )
    return merged.select(
        "uf_code", "product_key", "year_month", F.coalesce("current", "legacy").alias("volume"),
        F.when(F.col("current").isNotNull(), "current").otherwise("legacy").alias("source"),
    )


def national_sales(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Per dataset, month, state and product: the volume of all agents and their number (raw rows with the column `agent`)."""
    sums = monthly_by_code(rows, states, written_labels(rows), "agent")
    return sums.select("dataset", "year_month", "uf_code", "product_key", "volume", F.col("reporters").alias("agents"))

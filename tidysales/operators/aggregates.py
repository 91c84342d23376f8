"""Totals, shares and rankings over the published long table.

Each report is one hash aggregation with map-side partial aggregation, so a hot state or
product is combined inside each task before the shuffle.  Windows appear only over
already-aggregated rows whose partitions are bounded by the number of states or products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidysales.config import DIESEL_DATASET, MONTH_COLUMNS, OIL_DATASET
from tidysales.functions.dates import year_month_date
from tidysales.functions.text import label_key_py
from tidysales.operators.joins import stored_side
from tidysales.operators.quality import label_dictionary, state_dictionary
from tidysales.operators.reshape import raw_to_long

# The product label, as the oil-derivative sheet writes it, whose volume is diesel.
OIL_DIESEL_LABEL = "ÓLEO DIESEL (m3)"


def dated(curated: DataFrame) -> DataFrame:
    """Rows with a known month."""
    return curated.where(F.col("year_month").isNotNull())


def valued(curated: DataFrame) -> DataFrame:
    """Rows with a known month and a volume."""
    return curated.where(F.col("year_month").isNotNull() & F.col("volume").isNotNull())


def _ano():
    return F.year("year_month").cast("int").alias("ano")


def _reported_month():
    """Month of a row that carries a volume; NULL otherwise (for distinct counts)."""
    return F.when(F.col("volume").isNotNull(), F.col("year_month"))


def monthly_product_totals(curated: DataFrame) -> DataFrame:
    """National monthly volume per product, with reporting states and row counts."""
    return dated(curated).groupBy("dataset", "year_month", "product").agg(
        F.sum("volume").alias("volume"),
        F.countDistinct(F.when(F.col("volume").isNotNull(), F.col("uf"))).alias("states"),
        F.count(F.lit(1)).alias("rows"),
    )


def state_annual_totals(curated: DataFrame) -> DataFrame:
    """Yearly volume per state and product, with the number of months reported."""
    return dated(curated).groupBy("dataset", "uf", "product", _ano()).agg(
        F.sum("volume").alias("volume"),
        F.countDistinct(_reported_month()).alias("months_reported"),
    )


def quarterly_totals(curated: DataFrame) -> DataFrame:
    """Quarterly volume per state and product, with the number of months reported."""
    return dated(curated).groupBy(
        "dataset", "uf", "product", _ano(), F.quarter("year_month").alias("quarter")
    ).agg(
        F.sum("volume").alias("volume"),
        F.countDistinct(_reported_month()).alias("months_reported"),
    )


def regional_monthly_totals(curated: DataFrame, states: DataFrame) -> DataFrame:
    """Monthly volume per region, each state assigned by its folded name.

    Rows are first combined per (dataset, uf, month), so the name folding and the lookup
    join run on one row per state label and month rather than on every row.
    """
    per_state = dated(curated).groupBy("dataset", "uf", "year_month").agg(F.sum("volume").alias("volume"))
    names = stored_side(state_dictionary(curated, "uf", states).select("uf", "estado", "regiao"))
    matched = per_state.join(names, on="uf", how="left")
    return matched.groupBy("dataset", "regiao", "year_month").agg(
        F.sum("volume").alias("volume"),
        F.countDistinct("estado").alias("states"),
    )


def state_code_enrichment(curated: DataFrame, states: DataFrame) -> DataFrame:
    """Every long row once, plus the two-letter code and region of its state (NULL if unknown)."""
    names = stored_side(state_dictionary(curated, "uf", states).select("uf", "uf_code", "regiao"))
    return curated.join(names, on="uf", how="left").select(*curated.columns, "uf_code", "regiao")


def product_share_by_state(curated: DataFrame) -> DataFrame:
    """Share of each product in its state's monthly volume of the same dataset."""
    per_product = dated(curated).groupBy("dataset", "uf", "year_month", "product").agg(
        F.sum("volume").alias("volume")
    )
    state = Window.partitionBy("dataset", "uf", "year_month")
    with_state = per_product.withColumn("state_volume", F.sum("volume").over(state))
    share = F.when(
        F.col("volume").isNotNull() & (F.col("state_volume") != 0), F.col("volume") / F.col("state_volume")
    )
    return with_state.withColumn("share", share)


def annual_state_volume(curated: DataFrame) -> DataFrame:
    return valued(curated).groupBy("dataset", "product", _ano(), "uf").agg(F.sum("volume").alias("state_volume"))


def top_states_per_product_year(curated: DataFrame, top: int = 5) -> DataFrame:
    """The states with the largest yearly volume of each product; ties share a rank and stay."""
    annual = annual_state_volume(curated.where(F.col("uf").isNotNull())).withColumnRenamed(
        "state_volume", "annual_volume"
    )
    w = Window.partitionBy("dataset", "product", "ano").orderBy(F.col("annual_volume").desc())
    ranked = annual.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top)


def national_share_by_state(curated: DataFrame) -> DataFrame:
    """Each state's share of the national yearly volume of each product."""
    annual = annual_state_volume(curated)
    national = Window.partitionBy("dataset", "product", "ano")
    with_nat = annual.withColumn("national_volume", F.sum("state_volume").over(national))
    share = F.when(F.col("national_volume") != 0, F.col("state_volume") / F.col("national_volume"))
    return with_nat.withColumn("share", share)


def seasonality_index(curated: DataFrame) -> DataFrame:
    """Each calendar month's share of a product's volume over all years and states.

    Twelve conditional sums in one aggregation, then an unpivot gives all twelve months of
    every product without a cross join with a month list.
    """
    rows = valued(curated).withColumn("m", F.month("year_month"))
    sums = [F.sum(F.when(F.col("m") == i, F.col("volume"))).alias(str(i)) for i in range(1, 13)]
    per_product = rows.groupBy("dataset", "product").agg(*sums)
    long = per_product.unpivot(["dataset", "product"], [str(i) for i in range(1, 13)], "month", "month_volume")
    month_volume = F.coalesce(F.col("month_volume"), F.lit(0.0))
    total = F.sum(month_volume).over(Window.partitionBy("dataset", "product"))
    with_total = long.select(
        "dataset", "product", F.col("month").cast("int").alias("month"),
        month_volume.alias("month_volume"), total.alias("total"),
    )
    share = F.when(F.col("total") != 0, F.col("month_volume") / F.col("total"))
    return with_total.select(
        "dataset", "product", "month", "month_volume", share.alias("share"), (share * 12).alias("season_index")
    )


def series_coverage_gaps(curated: DataFrame) -> DataFrame:
    """Per state and product series: first and last reported month, and months missing between."""
    spans = valued(curated).groupBy("dataset", "uf", "product").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.countDistinct("year_month").alias("reported_months"),
    )
    span = F.months_between("last_month", "first_month").cast("int") + 1
    return spans.select(
        "dataset", "uf", "product", "first_month", "last_month", span.alias("span_months"), "reported_months",
        (span - F.col("reported_months")).alias("missing_months"),
    )


CUBE_LEVELS = {
    "uf,product,ano": ("uf", "product", "ano"),
    "uf,ano": ("uf", "ano"),
    "product,ano": ("product", "ano"),
    "ano": ("ano",),
    "total": (),
}


def cube_state_product_year(curated: DataFrame) -> DataFrame:
    """Yearly totals at every level of state, product and year, per dataset, in one shuffle.

    Grouping sets expand each row once per level before a single aggregation; the grouping
    id tells a subtotal apart from a genuine NULL state or product.
    """
    rows = valued(curated).select("dataset", "uf", "product", _ano(), "volume")
    sets = [[F.col("dataset"), *[F.col(c) for c in cols]] for cols in CUBE_LEVELS.values()]
    grouped = rows.groupingSets(sets, "dataset", "uf", "product", "ano").agg(
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("gid"),
    )
    grouping = ("dataset", "uf", "product", "ano")
    level = None
    for name, cols in CUBE_LEVELS.items():
        gid = sum(1 << (len(grouping) - 1 - i) for i, c in enumerate(grouping) if c != "dataset" and c not in cols)
        cond = F.col("gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return grouped.select("dataset", level.alias("level"), "uf", "product", "ano", "volume", "rows")


def diesel_cross_check(curated: DataFrame, oil_label: str = OIL_DIESEL_LABEL) -> DataFrame:
    """Diesel in the oil-derivative dataset against the diesel dataset, per state and month.

    Oil rows are combined per product label first; the label key (a Python step) runs on the
    distinct labels only.  The two sides meet in a full outer join, NULL state equal to
    NULL state.
    """
    rows = valued(curated)
    oil_rows = rows.where(F.col("dataset") == OIL_DATASET)
    per_product = oil_rows.groupBy("uf", "year_month", "product").agg(F.sum("volume").alias("v"))
    diesel_labels = label_dictionary(oil_rows, "product").where(F.col("label_key") == F.lit(label_key_py(oil_label)))
    oil = (
        per_product.join(stored_side(diesel_labels.select("product")), on="product", how="left_semi")
        .groupBy("uf", "year_month")
        .agg(F.sum("v").alias("oil_diesel_volume"))
    )
    diesel = (
        rows.where(F.col("dataset") == DIESEL_DATASET)
        .groupBy(F.col("uf").alias("d_uf"), F.col("year_month").alias("d_month"))
        .agg(F.sum("volume").alias("diesel_volume"))
    )
    cond = F.col("uf").eqNullSafe(F.col("d_uf")) & (F.col("year_month") == F.col("d_month"))
    joined = oil.join(diesel, on=cond, how="full_outer")
    return joined.select(
        F.when(F.col("year_month").isNotNull(), F.col("uf")).otherwise(F.col("d_uf")).alias("uf"),
        F.coalesce("year_month", "d_month").alias("year_month"),
        "oil_diesel_volume",
        "diesel_volume",
        (F.col("oil_diesel_volume") - F.col("diesel_volume")).alias("difference"),
    )


def with_codes(rows: DataFrame, states: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (uf, product and more) with uf_code and product_key; rows of unknown states drop out.

    `labels` has the columns uf and product with at least the labels of the rows; each distinct one
    is normalised once.
    """
    labels = stored_side(labels.select("uf", "product").distinct())
    codes = stored_side(state_dictionary(labels, "uf", states).select("uf", "uf_code"))
    keys = stored_side(label_dictionary(labels, "product", "product_key"))
    return rows.join(codes, on="uf").join(keys, on="product", how="left")


def monthly_by_code(wide: DataFrame, states: DataFrame, labels: DataFrame, reporter: str) -> DataFrame:
    """Monthly volume per dataset, state code and product key, with the number of reporters and of sheet rows.

    Columns: dataset, year_month, uf_code, product_key, volume, reporters, rows.  Rows are summed as the sheets
    hold them, one column per month, and only the sums are unpivoted: a sheet row reports all its months, so
    reporters and rows are counted once per year.  `labels` is as in `with_codes`.
    """
    coded = with_codes(wide.withColumnsRenamed({"ESTADO": "uf", "COMBUSTIVEL": "product"}), states, labels)
    dated_rows = coded.where(year_month_date(F.col("ANO"), F.lit(1)).isNotNull())
    sums = dated_rows.groupBy("dataset", "ANO", F.col("uf_code").alias("ESTADO"), F.col("product_key").alias("COMBUSTIVEL")).agg(
        *[F.sum(m).alias(m) for m in MONTH_COLUMNS], F.countDistinct(reporter).alias("reporters"), F.count(F.lit(1)).alias("rows")
    )
    long = raw_to_long(sums.withColumn("REGIAO", F.lit(None).cast("string")), keep=("dataset", "reporters", "rows"), with_created_at=False)
    return long.select(
        "dataset", "year_month", F.col("uf").alias("uf_code"), F.col("product").alias("product_key"), "volume", "reporters", "rows"
    )


def clean_monthly_sales_fact(current: DataFrame, states: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """National fact table per state code, normalised product label and month, from current raw rows.

    State folding and the Python label key run on the distinct labels only.  `labels` (columns uf, product) is
    where these are taken from, in one scan; any superset of the rows' labels will do, such as a two-column scan
    of the raw table, which spares recomputing the rows' lineage.
    """
    labels = written_labels(current) if labels is None else labels
    fact = monthly_by_code(current, states, labels, "source_file")
    return fact.select("dataset", "year_month", "uf_code", "product_key", "volume", F.col("reporters").alias("files"), "rows")


def written_labels(raw: DataFrame) -> DataFrame:
    """State and product labels of raw rows, under their names in the long table."""
    return raw.select(F.col("ESTADO").alias("uf"), F.col("COMBUSTIVEL").alias("product"))


def source_file_volume_summary(current_long: DataFrame) -> DataFrame:
    """What each workbook's latest committed landing contributes, per dataset."""
    return current_long.groupBy("dataset", "source_file").agg(
        F.max("ingest_date").alias("ingest_date"),
        F.countDistinct("uf").alias("states"),
        F.countDistinct("product").alias("products"),
        F.min(F.year("year_month")).cast("int").alias("first_year"),
        F.max(F.year("year_month")).cast("int").alias("last_year"),
        F.sum("volume").alias("volume"),
        F.count(F.when(F.col("volume").isNull(), 1)).alias("null_cells"),
    )


NATURAL_KEY = ("dataset", "year_month", "uf", "product")


def _key_sums(long: DataFrame, name: str) -> DataFrame:
    return long.where(F.col("year_month").isNotNull()).groupBy(*NATURAL_KEY).agg(
        F.sum("volume").alias(name), F.lit(True).alias(f"has_{name}")
    )


def curated_vs_snapshot_diff(curated: DataFrame, current_long: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Keys where the published table and the current committed landings disagree."""
    left = _key_sums(curated, "curated_volume")
    right = _key_sums(current_long, "current_volume")
    right = right.select(*[F.col(k).alias(f"r_{k}") for k in NATURAL_KEY], "current_volume", "has_current_volume")
    cond = None
    for k in NATURAL_KEY:
        term = F.col(k).eqNullSafe(F.col(f"r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(right, on=cond, how="full_outer")
    a, b = F.col("curated_volume"), F.col("current_volume")
    status = (
        F.when(F.col("has_current_volume").isNull(), F.lit("only_curated"))
        .when(F.col("has_curated_volume").isNull(), F.lit("only_current"))
        .when((a.isNull() != b.isNull()) | (F.abs(a - b) > tolerance), F.lit("changed"))
    )
    in_left = F.col("has_curated_volume").isNotNull()
    return joined.select(
        *[F.when(in_left, F.col(k)).otherwise(F.col(f"r_{k}")).alias(k) for k in NATURAL_KEY],
        "curated_volume",
        "current_volume",
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def curated_dedup_latest(curated: DataFrame) -> DataFrame:
    """For each key of the published table, the rows written by its latest run, unchanged.

    The latest run per key is found by aggregation and joined back; a key holding many rows
    is split by adaptive skew handling instead of gathering in one task.
    """
    latest = curated.groupBy(*NATURAL_KEY).agg(F.max("created_at").alias("latest"))
    latest = latest.select(*[F.col(k).alias(f"l_{k}") for k in NATURAL_KEY], "latest")
    cond = F.col("created_at") == F.col("latest")
    for k in NATURAL_KEY:
        cond = cond & F.col(k).eqNullSafe(F.col(f"l_{k}"))
    return curated.join(latest, on=cond, how="left_semi")


def dataset_freshness(curated: DataFrame) -> DataFrame:
    """Per dataset: the latest load, the latest month with a volume, and that month's coverage.

    A dataset is a very hot key, so there is no join on it: a first aggregation per
    (dataset, month) combines map-side, and a second one over those few rows per dataset
    picks the latest month with max_by.
    """
    has_volume = F.col("volume").isNotNull()
    per_month = curated.groupBy("dataset", "year_month").agg(
        F.max("created_at").alias("last_created_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count("volume").alias("valued"),
        F.countDistinct(F.when(has_volume, F.col("uf"))).alias("states"),
        F.countDistinct(F.when(has_volume, F.col("product"))).alias("products"),
        F.sum("volume").alias("volume"),
    )
    month_with_volume = F.when((F.col("valued") > 0) & F.col("year_month").isNotNull(), F.col("year_month"))
    latest = per_month.groupBy("dataset").agg(
        F.sum("rows").alias("rows"),
        F.max("last_created_at").alias("last_created_at"),
        F.max(month_with_volume).alias("last_month"),
        F.max_by(F.struct("valued", "states", "products", "volume"), month_with_volume).alias("m"),
    )
    in_month = F.col("last_month").isNotNull()
    return latest.select(
        "dataset", "rows", "last_created_at", "last_month",
        F.when(in_month, F.col("m.valued")).otherwise(0).alias("rows_last_month"),
        F.when(in_month, F.col("m.states")).otherwise(0).alias("states_last_month"),
        F.when(in_month, F.col("m.products")).otherwise(0).alias("products_last_month"),
        F.when(in_month, F.col("m.volume")).alias("volume_last_month"),
    )

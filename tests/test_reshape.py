"""The wide-to-long transform on made-up edge rows, its variants, and its invariants."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidysales.operators.columns import ColumnCollisionError, unaccent_columns
from tidysales.operators.reshape import SheetShapeError, long_to_wide, raw_to_long, sheet_to_long, unpivot_dynamic

MONTHS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]
SCHEMA = ", ".join(
    ["`COMBUSTÍVEL` string", "ANO bigint", "`REGIÃO` string", "ESTADO string"]
    + [f"{m} double" for m in MONTHS]
    + ["TOTAL double"]
)
FIXED = dt.datetime(2022, 2, 18, 1, 0, 0)


def row(product, year, region, state, jan=None, fev=None, dez=None, total=None):
    return (product, year, region, state, jan, fev, *([None] * 9), dez, total)


# Made-up rows: accents and a unit suffix in values, rows that differ only by region,
# zero, negative and a wrong total, an empty row, and a NULL year.
EDGE = [
    row("ÓLEO DIESEL (m3)", 2020, "SUDESTE", "SÃO PAULO", 10.5, 20.25, 30.0, 60.75),
    row("ÓLEO DIESEL (m3)", 2020, "SUL", "SÃO PAULO", 10.5, 20.25, 30.0, 60.75),
    row("GASOLINA", 2021, "NORTE", "ACRE", 0.0, -1.5, None, 999.0),
    row("GLP", 2019, "NORTE", "PARÁ"),
    row("GLP", None, "SUL", "PARANÁ", 4.0, None, None, 4.0),
]


@pytest.fixture()
def edge(spark):
    return unaccent_columns(spark.createDataFrame(EDGE, SCHEMA))


def test_edge_rows(edge):
    long = sheet_to_long(edge).collect()
    assert len(long) == 60
    volumes = [r.volume for r in long if r.volume is not None]
    assert len(volumes) == 9 and sum(volumes) == 124.0
    assert sum(1 for r in long if r.year_month is None) == 12
    assert len({r.created_at for r in long}) == 1
    assert {r.uf for r in long} == {"SÃO PAULO", "ACRE", "PARÁ", "PARANÁ"}
    sp_jan = [r for r in long if r.uf == "SÃO PAULO" and r.year_month == dt.date(2020, 1, 1)]
    assert len(sp_jan) == 2 and all(r.product == "ÓLEO DIESEL (m3)" and r.unit == "m3" for r in sp_jan)


def test_columns_and_types(edge):
    long = sheet_to_long(edge, FIXED)
    assert long.columns == ["year_month", "uf", "product", "unit", "volume", "created_at"]
    assert [f.dataType.simpleString() for f in long.schema.fields] == ["date", "string", "string", "string", "double", "timestamp"]


def test_total_variants_and_order(edge):
    base = sorted(map(tuple, sheet_to_long(edge, FIXED).collect()), key=repr)
    assert sorted(map(tuple, sheet_to_long(edge.drop("TOTAL"), FIXED).collect()), key=repr) == base
    assert sorted(map(tuple, sheet_to_long(edge.withColumnRenamed("TOTAL", "Total"), FIXED).collect()), key=repr) == base
    shuffled = edge.select(*reversed(edge.columns))
    assert sorted(map(tuple, sheet_to_long(shuffled, FIXED).collect()), key=repr) == base


def test_measure_variants(edge):
    three = edge.select("COMBUSTIVEL", "ANO", "REGIAO", "ESTADO", "Jan", "Fev", "Mar")
    assert sheet_to_long(three).count() == 15
    extra = edge.withColumn("Ajuste", F.lit(1.0))
    rows = sheet_to_long(extra).collect()
    assert len(rows) == 65 and sum(1 for r in rows if r.year_month is None) == 12 + 5
    widened = edge.withColumn("Jan", F.col("Jan").cast("bigint"))
    assert dict(sheet_to_long(widened).dtypes)["volume"] == "double"
    with pytest.raises(SheetShapeError):
        sheet_to_long(edge.withColumn("Obs", F.lit("x")))
    with pytest.raises(SheetShapeError):
        sheet_to_long(edge.select("COMBUSTIVEL", "ANO", "REGIAO", "ESTADO"))
    with pytest.raises(SheetShapeError):
        sheet_to_long(edge.drop("REGIAO"))
    both = edge.toDF(*edge.columns[:-1], "regiao")  # REGIAO and regiao side by side
    with pytest.raises(ColumnCollisionError):
        sheet_to_long(both)


def test_two_digit_year_and_empty_input(spark, edge):
    short = sheet_to_long(edge.withColumn("ANO", F.lit(20).cast("bigint")))
    assert short.where(F.col("year_month").isNotNull()).count() == 0
    assert sheet_to_long(edge.limit(0)).count() == 0


def test_raw_form_matches_sheet_form(spark, edge):
    """The fixed-schema path used on landed raw rows gives the same rows as the dynamic one."""
    raw = edge.withColumn("dataset", F.lit("d"))
    fixed = raw_to_long(raw, keep=("dataset",), created_at=FIXED).drop("dataset")
    assert sorted(map(tuple, fixed.collect()), key=repr) == sorted(map(tuple, sheet_to_long(edge, FIXED).collect()), key=repr)


def test_unpivot_then_repivot_round_trip(spark, edge):
    long = sheet_to_long(edge, FIXED).withColumn("dataset", F.lit("d"))
    wide = long_to_wide(long)
    back = {(r.uf, r.product, r.ano): [r[m] for m in MONTHS] for r in wide.collect()}
    sums = {}
    for r in long.where("year_month is not null and volume is not null").collect():
        key = (r.uf, r.product, r.year_month.year)
        sums.setdefault(key, [None] * 12)
        m = r.year_month.month - 1
        sums[key][m] = (sums[key][m] or 0.0) + r.volume
    for key, months in sums.items():
        assert back[key] == months


cells = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 3)))
wide_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "b ", None]), st.one_of(st.none(), st.integers(1, 3000)),
        st.sampled_from(["N", "S"]), st.sampled_from(["X", "Y", None]),
        *[cells] * 12,
    ),
    min_size=0,
    max_size=12,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=wide_rows, n_months=st.integers(1, 12))
def test_properties(spark, rows, n_months):
    schema = ", ".join(["COMBUSTIVEL string", "ANO bigint", "REGIAO string", "ESTADO string"] + [f"{m} double" for m in MONTHS])
    wide = spark.createDataFrame(rows, schema).select("COMBUSTIVEL", "ANO", "REGIAO", "ESTADO", *MONTHS[:n_months])
    long = sheet_to_long(wide, FIXED)
    got = long.agg(F.count(F.lit(1)), F.sum("volume")).first()
    assert got[0] == len(rows) * n_months
    expected = sum(v for r in rows for v in r[4:4 + n_months] if v is not None)
    assert got[1] == pytest.approx(expected if any(v is not None for r in rows for v in r[4:4 + n_months]) else None, abs=1e-6)
    reordered = wide.select(*reversed(wide.columns))
    assert sheet_to_long(reordered, FIXED).count() == got[0]


def test_unpivot_dynamic_takes_every_other_column(spark):
    df = spark.createDataFrame([("f", "p", 2020, "r", "e", 1, 2.0, None)],
                               "source_file string, combustivel string, ano bigint, regiao string, estado string, "
                               "`a b` bigint, `c.d` double, z double")
    out = unpivot_dynamic(df, ("source_file", "combustivel", "ano", "regiao", "estado"))
    assert sorted((r.mes, r.volume) for r in out.collect() if r.volume is not None) == [("a b", 1.0), ("c.d", 2.0)]
    assert out.count() == 3

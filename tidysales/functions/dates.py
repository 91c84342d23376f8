"""Column expressions for months, dates and dated storage prefixes.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidysales.config import MONTH_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def month_lookup(names=MONTH_COLUMNS, lower: bool = True) -> dict[str, int]:
    """Map month labels to 1..12 in the order given."""
    return {(n.lower() if lower else n): i for i, n in enumerate(names, start=1)}


def month_number(label: Column, mapping: dict[str, int] | None = None) -> Column:
    """Month number 1..12 of a month label compared by equality; any other label gives NULL.

    The default labels are the lower-cased Portuguese abbreviations 'jan' .. 'dez'.
    A map lookup is one expression, where a chain of twelve CASE branches is twelve.
    """
    mapping = month_lookup() if mapping is None else mapping
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(table, label)


def year_month_date(year: Column, month: Column) -> Column:
    """First day of the month of a year; NULL unless the year has four digits (1000..9999).

    month must be 1..12 or NULL (a NULL month gives NULL).
    """
    return F.when(year.between(1000, 9999), F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def concat_year_month(year: Column, month: Column) -> Column:
    """Unpadded 'year-month' label such as '2020-1'; NULL when either part is NULL."""
    return F.concat(year.cast("string"), F.lit("-"), month.cast("string"))


def parse_year_month(label: Column) -> Column:
    """Parse a 'yyyy-M' label to the first day of that month; NULL for anything else."""
    return F.when(label.rlike(r"^[0-9]{4}-[0-9]{1,2}$"), F.try_to_date(label, "yyyy-M"))


def load_timestamp(at: _dt.datetime | None = None) -> Column:
    """One instant for every row of a query: the query start, or the time the caller gives."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def format_date_prefix(day: Column, source: str, root: str = "raw") -> Column:
    """Dated folder of the raw area, e.g. 'raw/fuel_sales/2022/02/18/'."""
    return F.concat(F.lit(f"{root}/{source}/"), F.date_format(day, "yyyy/MM/dd"), F.lit("/"))


def year_of(day: Column) -> Column:
    return F.year(day).cast("int")


def months_since_2000(day: Column) -> Column:
    """Whole months from 2000-01 to the month of a date (2000-01 is 0)."""
    return (F.year(day) - 2000) * 12 + F.month(day) - 1

"""Column expressions: months and dates, text folding, file names."""

from tidysales.functions.dates import (
    concat_year_month,
    format_date_prefix,
    load_timestamp,
    month_number,
    parse_year_month,
    utc_date,
    year_month_date,
)
from tidysales.functions.text import (
    file_basename,
    file_extension,
    fold_text,
    folder_date,
    label_key,
    strip_accents,
    unaccent_name,
)

__all__ = [
    "concat_year_month",
    "file_basename",
    "file_extension",
    "fold_text",
    "folder_date",
    "format_date_prefix",
    "label_key",
    "load_timestamp",
    "month_number",
    "parse_year_month",
    "strip_accents",
    "unaccent_name",
    "utc_date",
    "year_month_date",
]

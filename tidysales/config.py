"""Names and constants shared by every job."""

from __future__ import annotations

# Dataset names: sheet position 1 of a workbook holds oil-derivative fuels, position 2 diesel.
OIL_DATASET = "sales_of_oil_derivative_fuels"
DIESEL_DATASET = "sales_of_diesel"
DATASETS = (OIL_DATASET, DIESEL_DATASET)
SHEET_POSITION = {OIL_DATASET: 1, DIESEL_DATASET: 2}
CACHE_NUMBER = {OIL_DATASET: 1, DIESEL_DATASET: 2}

# Month column headers of the wide sheets, January to December (Portuguese abbreviations).
MONTH_COLUMNS = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Month names of the older (legacy) sheets, January to December, spelt out without accents.
LEGACY_MONTH_COLUMNS = (
    "janeiro", "fevereiro", "marco", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)

# Identifier columns of a wide sheet, as landed (accents removed, original case).
SHEET_IDS = ("COMBUSTIVEL", "ANO", "REGIAO", "ESTADO")
# The same identifiers after the header lower-casing of the transform.
LOWER_IDS = ("combustivel", "ano", "regiao", "estado")
TOTAL_COLUMN = "TOTAL"

# Columns a landing run adds to every raw row.
LANDING_COLUMNS = ("dataset", "ingest_date", "run_id", "source_file", "landed_at")

# Landing and identifier columns that reports carry for each raw row.
RAW_IDS_AND_LANDING = ("dataset", "ingest_date", "run_id", "source_file", "COMBUSTIVEL", "ANO", "REGIAO", "ESTADO")

# The unit every volume is reported in.
UNIT = "m3"

# Output columns of the curated long table, in order.
LONG_COLUMNS = ("year_month", "uf", "product", "unit", "volume", "created_at")

# Default source name used in the dated raw-area prefix raw/<source>/YYYY/MM/DD/.
DEFAULT_SOURCE = "fuel_sales"

# Status values of the landing-run log.
STATUS_SUCCESS = "success"
STATUS_FAILED = "failed"
STATUS_RUNNING = "running"

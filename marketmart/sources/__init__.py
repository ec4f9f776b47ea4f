"""Typed readers for the raw inputs and the canonical tables derived from them."""

from marketmart.sources.readers import (
    SchemaMismatchError,
    clean_prices,
    current_prices,
    date_series,
    labor_rows,
    latest_records,
    parse_iso_date,
    price_quarantine,
    read_company_profiles,
    read_labor_stats,
    read_profile_updates,
    read_region_codes,
    read_stock_prices,
    read_table,
    table_path,
    valid_price_records,
)
from marketmart.sources.schemas import (
    COMPANY_PROFILES,
    CURRENT_PRICES,
    LABOR_STATS,
    PROFILE_UPDATES,
    REGION_CODES,
    STOCK_PRICES,
)

__all__ = [
    "COMPANY_PROFILES",
    "CURRENT_PRICES",
    "LABOR_STATS",
    "PROFILE_UPDATES",
    "REGION_CODES",
    "STOCK_PRICES",
    "SchemaMismatchError",
    "clean_prices",
    "current_prices",
    "date_series",
    "labor_rows",
    "latest_records",
    "parse_iso_date",
    "price_quarantine",
    "read_company_profiles",
    "read_labor_stats",
    "read_profile_updates",
    "read_region_codes",
    "read_stock_prices",
    "read_table",
    "table_path",
    "valid_price_records",
]

"""Column -> Column helpers.

All are built from native Spark expressions so they stay inside
whole-stage code generation; none needs a Python UDF except the
Unicode NFKC folding in :mod:`fxtally.functions.symbols`, which runs
only over distinct symbols.
"""

from fxtally.functions.amounts import (
    convert_to_usd,
    decimal_cast,
    fraction_digits,
    scale_amount,
)
from fxtally.functions.dates import event_date, parse_event_ts, quote_date, request_dates
from fxtally.functions.json import is_valid_json, json_scalar, json_value
from fxtally.functions.symbols import normalize_symbol

__all__ = [
    "convert_to_usd", "decimal_cast", "fraction_digits", "scale_amount",
    "event_date", "parse_event_ts", "quote_date", "request_dates",
    "is_valid_json", "json_scalar", "json_value", "normalize_symbol",
]

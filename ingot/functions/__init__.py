"""Column expressions: spreadsheet casts, calendar keys and safe ratios."""

from .casts import to_date, to_decimal, to_integer, typed
from .dates import calendar_columns, date_key, month_key
from .ratios import safe_pct, safe_ratio

__all__ = ["to_date", "to_decimal", "to_integer", "typed", "calendar_columns", "date_key",
           "month_key", "safe_pct", "safe_ratio"]

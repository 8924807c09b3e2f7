"""Column expressions: day-first dates, text keys, log fields and devices."""

from starloom.functions.dates import (
    date_key,
    date_key_to_date,
    latest_edit,
    parse_day_first,
    shift_years,
    us_week,
)
from starloom.functions.text import blank_to_null, text_key
from starloom.functions.weblog import device_of

__all__ = [
    "blank_to_null",
    "date_key",
    "date_key_to_date",
    "device_of",
    "latest_edit",
    "parse_day_first",
    "shift_years",
    "text_key",
    "us_week",
]

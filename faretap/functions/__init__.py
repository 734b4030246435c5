"""Column expressions: time and date parsing, customer flag, body numbers."""

from faretap.functions.body_number import standardize_body_number
from faretap.functions.parsing import (
    is_customer,
    parse_service_day,
    parse_tap_time,
    tap_date,
)

__all__ = [
    "is_customer",
    "parse_service_day",
    "parse_tap_time",
    "standardize_body_number",
    "tap_date",
]

"""Column functions: parsing raw ERP text and labelling due dates."""

from millrun.functions.parsing import (
    integer,
    is_date,
    is_integer,
    is_number,
    is_time,
    number,
    parse,
    day,
    moment,
    strip_leading_zeros,
)
from millrun.functions.labels import due_label

__all__ = [
    "day",
    "due_label",
    "integer",
    "is_date",
    "is_integer",
    "is_number",
    "is_time",
    "moment",
    "number",
    "parse",
    "strip_leading_zeros",
]

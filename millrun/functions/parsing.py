"""Typing of raw ERP text, as native Spark expressions.

Raw extracts carry every value as text: numbers with a decimal comma, dates
as ``dd/MM/yyyy`` and times as ``dd/MM/yyyy HH:mm``.  Each parser first checks
the exact shape with a regular expression and then converts with a ``try_``
function, so a malformed value becomes NULL instead of failing the job, under
ANSI mode or not.  Everything stays inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrun import config

# Shapes of valid raw values (surrounding spaces allowed for numbers only).
NUMBER_SHAPE = r"^ *-?[0-9]+([.,][0-9]+)? *\z"
INTEGER_SHAPE = r"^ *-?[0-9]+ *\z"
DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"

DATE_FORMAT = "dd/MM/yyyy"
TIME_FORMAT = "dd/MM/yyyy HH:mm"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def number(c, dtype=config.NUMBER) -> Column:
    """Decimal-comma (or dot) number rounded half away from zero; else NULL."""
    c = _col(c)
    text = F.replace(F.trim(c), F.lit(","), F.lit("."))
    return F.when(c.rlike(NUMBER_SHAPE), text.try_cast(dtype))


def integer(c) -> Column:
    """Whole number with optional minus; '0010' is 10, '12,5' is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_SHAPE), F.trim(c).try_cast("int"))


def day(c) -> Column:
    """A ``dd/MM/yyyy`` value naming a real calendar day; else NULL."""
    c = _col(c)
    ok = c.rlike(DATE_SHAPE) & (F.substring(c, 7, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_date(c, DATE_FORMAT))


def moment(c) -> Column:
    """A ``dd/MM/yyyy HH:mm`` wall-clock time; else NULL."""
    c = _col(c)
    ok = c.rlike(TIME_SHAPE) & (F.substring(c, 7, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_timestamp(c, F.lit(TIME_FORMAT)))


def strip_leading_zeros(c) -> Column:
    """Drop every leading '0': '00010' -> '10', '00000' -> ''."""
    return F.ltrim(_col(c), F.lit("0"))


_PARSERS = {
    "number": number,
    "integer": integer,
    "date": day,
    "time": moment,
    "stripped": strip_leading_zeros,
    "text": _col,
}


def parse(c, kind: str) -> Column:
    """Apply the parser of a column kind ('text', 'number', 'integer', 'date', 'time', 'stripped')."""
    return _PARSERS[kind](c)


def is_number(c) -> Column:
    return _col(c).isNull() | number(c).isNotNull()


def is_integer(c) -> Column:
    return _col(c).isNull() | integer(c).isNotNull()


def is_date(c) -> Column:
    return _col(c).isNull() | day(c).isNotNull()


def is_time(c) -> Column:
    return _col(c).isNull() | moment(c).isNotNull()

"""Column expressions: parsing of feed text, names, keys and time arithmetic.

Every time value is a ``timestamp_ntz`` (wall-clock time without zone), so nothing here depends on
the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.constants import OPEN_END

# Text form of feed timestamps, and of the date inside feed file names.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
FILE_DATE_PATTERN = "ddMMyyyy"
# Eight digits standing alone inside a file name: the file's DDMMYYYY date.
FILE_DATE_REGEX = r"(?<![0-9])([0-9]{8})(?![0-9])"
# A whole file name, with the day, month and year of that date if it has one.
FILE_NAME_REGEX = r"(?s)^(?:.*?(?<![0-9])([0-9]{2})([0-9]{2})([0-9]{4})(?![0-9]).*|.*)$"
# A signed amount with ',' or '.' as the decimal point.
AMOUNT_REGEX = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$"
# Shape of a feed timestamp before it is checked as a real time.
TIME_TEXT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_EPOCH = _dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal from text ``yyyy-MM-dd[ HH:mm:ss]`` or a Python date/time."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value if len(value) > 10 else f"{value} 00:00:00"
    return F.to_timestamp_ntz(F.lit(text), F.lit(TIME_PATTERN))


def open_end() -> Column:
    """End of an open version, 2999-12-31 00:00:00."""
    return ts_literal(OPEN_END)


def text_time(c: Column | str) -> Column:
    """Feed text ``yyyy-MM-dd HH:mm:ss`` as a timestamp; malformed or impossible text fails the query."""
    return F.to_timestamp_ntz(_col(c), F.lit(TIME_PATTERN))


def try_text_time(c: Column | str) -> Column:
    """As :func:`text_time`, but NULL for text that is not a real time of that form."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT_REGEX), c.try_cast("timestamp_ntz"))


def file_day(name: Column | str) -> Column:
    """Midnight of the DDMMYYYY date in a feed file name; a name without a valid date fails the query."""
    digits = F.regexp_extract(_col(name), FILE_DATE_REGEX, 1)
    return F.to_timestamp_ntz(F.when(digits != "", digits), F.lit(FILE_DATE_PATTERN))


def file_day_or_null(name: Column | str) -> Column:
    """Midnight of the DDMMYYYY date in a feed file name, or NULL when there is no valid one."""
    # The whole name becomes "year-month-day", or "--" if it has no date: one search for each name.
    return F.regexp_replace(_col(name), FILE_NAME_REGEX, "$3-$2-$1").try_cast("timestamp_ntz")


def valid_amount_text(c: Column | str) -> Column:
    """True when the text is a signed number with ',' or '.' as decimal point."""
    return _col(c).rlike(AMOUNT_REGEX)


def amount(c: Column | str) -> Column:
    """Amount text with a decimal comma (or point) as ``decimal(11,2)``, halves rounded away from zero.

    NULL stays NULL. Text that is not a number, or does not fit after rounding, fails the query.
    """
    c = _col(c)
    number = F.regexp_replace(c, ",", ".").cast("decimal(11,2)")
    return (F.when(c.isNull(), F.lit(None).cast("decimal(11,2)"))
            .when(valid_amount_text(c), number)
            .otherwise(F.raise_error(F.concat(F.lit("unreadable amount: "), c)).cast("decimal(11,2)")))


def try_amount(c: Column | str) -> Column:
    """As :func:`amount`, but NULL for text that cannot be read or does not fit."""
    c = _col(c)
    return F.when(valid_amount_text(c), F.regexp_replace(c, ",", ".").try_cast("decimal(11,2)"))


def change_time(update_col: str = "update_dt", create_col: str = "create_dt") -> Column:
    """Change time of a source row: its update time, else its creation time."""
    return F.coalesce(F.col(update_col), F.col(create_col))


def full_name(last: str = "last_name", first: str = "first_name", middle: str = "patronymic") -> Column:
    """Last, first and middle name joined by single blanks; a missing part counts as empty."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in (last, first, middle)])


def trim_key(c: Column | str) -> Column:
    """A fixed-width key without its leading and trailing blanks (inner blanks stay)."""
    return F.btrim(_col(c), F.lit(" "))


def day_start(c: Column | str) -> Column:
    """Midnight of the timestamp's day."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def minus_second(c: Column | str, seconds: int = 1) -> Column:
    return F.timestamp_add("SECOND", F.lit(-seconds), _col(c))


def plus_second(c: Column | str, seconds: int = 1) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), _col(c))


def gap_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def minute_field(start: Column | str, end: Column | str) -> Column:
    """Minute field (0 to 59) of the day-to-second interval from ``start`` to ``end``."""
    return F.extract(F.lit("MINUTE"), _col(end) - _col(start)).cast("int")


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("SECOND", ts_literal(_EPOCH), _col(c))

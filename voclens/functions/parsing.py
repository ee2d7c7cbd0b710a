"""Strict parsers for the text fields of landed export rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voclens.functions.binding import let
from voclens.functions.text import _col, strip_whitespace

# A feedback id: optional sign, then ASCII digits only.
ID_PATTERN = r"^[+-]?[0-9]+\z"

# ISO 8601 creation times: a date, optionally 'T' or one space and a time of
# HH:MM, HH:MM:SS or HH:MM:SS.f (1-6 fraction digits), optionally 'Z' or an
# offset +HH:MM / -HH:MM after the time. ``\z`` is the very end; ``$`` would allow a line break there.
CREATED_AT_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_feedback_id(c) -> Column:
    """Raw id text to BIGINT, or NULL unless it is a plain decimal integer.

    Surrounding whitespace is ignored; a sign and leading zeros are allowed;
    values outside the signed 64-bit range are rejected.
    """
    s = strip_whitespace(_col(c))
    return F.when(s.rlike(ID_PATTERN), s.try_cast("bigint"))


def created_at_parts(c) -> Column:
    """ARRAY of the eight text fields of a well-shaped creation time
    (year, month, day, hour, minute, second, fraction, zone; '' when
    absent), or NULL when the text does not have a valid shape."""
    s = _col(c)
    # One regex pass lays the fields out as "Y|M|D|h|m|s|fraction|zone"; a
    # group that did not take part contributes an empty field.
    laid_out = F.regexp_replace(s, CREATED_AT_PATTERN, "$1|$2|$3|$4|$5|$6|$7|$8")
    return F.when(s.rlike(CREATED_AT_PATTERN), F.split(laid_out, r"\|"))


def created_at_from_parts(parts) -> Column:
    """TIMESTAMP_NTZ from ``created_at_parts``; NULL for impossible dates
    or times. Offsets are converted to UTC."""
    return let(_col(parts), _timestamp_from_parts)


def _timestamp_from_parts(p: Column) -> Column:

    def part(i: int) -> Column:
        return F.get(p, i)

    def number(i: int) -> Column:
        return F.coalesce(F.nullif(part(i), F.lit("")).try_cast("int"), F.lit(0))

    year, month, day = (part(i).try_cast("int") for i in (0, 1, 2))
    hour, minute, second_whole = number(3), number(4), number(5)
    micros = F.rpad(part(6), 6, "0").try_cast("int")
    total_micros = (second_whole.cast("long") * F.lit(1000000) + micros).cast("decimal(10,0)")
    seconds = (total_micros / F.lit(1000000)).cast("decimal(8,6)")
    zone = part(7)
    signed = F.startswith(zone, F.lit("+")) | F.startswith(zone, F.lit("-"))
    sign = F.when(F.startswith(zone, F.lit("-")), F.lit(-1)).otherwise(F.lit(1))
    off_h = F.when(signed, F.substring(zone, 2, 2).try_cast("int")).otherwise(F.lit(0))
    off_m = F.when(signed, F.substring(zone, 5, 2).try_cast("int")).otherwise(F.lit(0))
    fields_ok = (
        (year >= 1)
        & (hour <= 23)
        & (minute <= 59)
        & (second_whole <= 59)
        & (off_h <= 23)
        & (off_m <= 59)
    )
    wall = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    offset = F.make_dt_interval(F.lit(0), off_h * sign, off_m * sign)
    return F.when(fields_ok, wall - offset)


def parse_created_at(c) -> Column:
    """Raw creation-time text to TIMESTAMP_NTZ, or NULL when not valid.

    A date alone means midnight. With 'Z' or an offset the instant is
    converted to UTC; otherwise the wall-clock value is kept as written.
    Impossible dates and times (Feb 30, 24:00, :60) are rejected. The
    text is matched once however often the result is used.
    """
    return let(created_at_parts(c), created_at_from_parts)

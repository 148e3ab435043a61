"""Calendar and time-zone expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/Chicago"

# English day names, Sunday first, blank-padded to 9 characters (the width of "Wednesday").
PADDED_DAY_NAMES = ["Sunday   ", "Monday   ", "Tuesday  ", "Wednesday", "Thursday ", "Friday   ", "Saturday "]

# Heatmap labels for the padded day names above, in the same order.
DAY_LABELS = ["0_Sun", "1_Mon", "2_Tue", "3_Wed", "4_Thu", "5_Fri", "6_Sat"]

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local(c: str | Column, tz: str) -> Column:
    """UTC wall time to wall time in `tz` (both TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col_(c))


def from_local(c: str | Column, tz: str) -> Column:
    """Wall time in `tz` to UTC wall time."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), col_(c))


def padded_day_name(d: str | Column) -> Column:
    """English day name of a date, right-padded with blanks to 9 characters."""
    return F.element_at(F.array(*[F.lit(n) for n in PADDED_DAY_NAMES]), F.dayofweek(col_(d)))


def day_label(padded_name: str | Column) -> Column:
    """'0_Sun' … '6_Sat' for a padded day name; NULL for anything else."""
    expr = None
    for name, label in zip(PADDED_DAY_NAMES, DAY_LABELS):
        expr = (F.when if expr is None else expr.when)(col_(padded_name) == name, label)
    return expr


def sunday_week_number(d: str | Column) -> Column:
    """ISO week number of the Sunday on or before the date (a Sunday-based week)."""
    d = col_(d)
    return F.weekofyear(F.date_sub(d, F.dayofweek(d) - 1))


def monday_of(d: str | Column) -> Column:
    """The Monday starting the Monday-to-Sunday week of a date."""
    d = col_(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def midnight(d: str | Column) -> Column:
    """00:00 of a date as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.date_format(col_(d), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def parse_instant(s: str | Column) -> Column:
    """An ISO-8601 instant (with 'Z' or an offset) as UTC TIMESTAMP_NTZ; NULL when it does not parse."""
    micros = F.unix_micros(col_(s).try_cast("timestamp"))
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}([ ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z)$"
_ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"


def _to_micros(s: Column) -> Column:
    """Leave out the digits of a fraction beyond microseconds."""
    return F.regexp_replace(s, r"(\.\d{6})\d+", "$1")


def parse_utc_text(s: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' or 'YYYY-MM-DDTHH:MM:SS[.ffffff]Z' as UTC TIMESTAMP_NTZ, else NULL, also for longer fractions."""
    s = col_(s)
    plain = F.regexp_replace(F.regexp_replace(s, "Z$", ""), "T", " ")
    return F.when(s.rlike(_UTC_TEXT), plain.try_cast("timestamp_ntz"))


def parse_iso_z(s: str | Column) -> Column:
    """An ISO-8601 UTC instant ending in 'Z', with or without a fraction, as TIMESTAMP_NTZ, else NULL."""
    s = col_(s)
    return F.when(s.rlike(_ISO_Z), parse_instant(_to_micros(s)))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ, floored."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col_(ts))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")

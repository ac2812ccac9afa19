"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with milliseconds and a 'Z' or +HH:MM / -HH:MM offset.
ISO_INSTANT_MS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$"
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def parse_instant(text: Column) -> Column:
    """The UTC instant of 'yyyy-MM-ddTHH:mm:ss.SSS' + 'Z' or an offset; NULL otherwise.

    The explicit offset makes the result independent of the session zone, and
    ``try_to_timestamp`` turns calendar-invalid dates into NULL instead of errors.
    """
    return F.when(text.rlike(ISO_INSTANT_MS), F.try_to_timestamp(text, F.lit(_ISO_PATTERN)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(value: _dt.datetime | str) -> Column:
    """A timestamp literal for an instant given in UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def whole_years(born: Column, as_of: Column) -> Column:
    """Whole years between two dates; 29 February birthdays fall on 1 March in common years.

    A birthday on ``as_of`` counts as reached.
    """
    y = F.year(as_of) - F.year(born)
    leap = ((F.year(as_of) % 4 == 0) & (F.year(as_of) % 100 != 0)) | (F.year(as_of) % 400 == 0)
    feb29 = (F.month(born) == 2) & (F.dayofmonth(born) == 29)
    b_month = F.when(feb29 & ~leap, F.lit(3)).otherwise(F.month(born))
    b_day = F.when(feb29 & ~leap, F.lit(1)).otherwise(F.dayofmonth(born))
    before = (F.month(as_of) < b_month) | ((F.month(as_of) == b_month) & (F.dayofmonth(as_of) < b_day))
    return (y - F.when(before, 1).otherwise(0)).cast("int")

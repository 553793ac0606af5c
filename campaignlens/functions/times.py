"""Strict ISO-8601 parsing as column expressions.

Times arrive as text, the way the API wrote them: ``2022-03-10T09:00:00.000+01:00``,
``...Z``, without a fraction, rarely without a zone, or as a bare date.  The
reports need the UTC instant, date, month or hour of such text, and the result
must not depend on the session time zone.  The rules:

* the text must be ``YYYY-MM-DD``, optionally followed by ``THH:MM:SS``, an
  optional fraction of 1 to 9 digits and an optional zone ``Z`` or
  ``+HH:MM`` / ``-HH:MM`` (at most 18:00), and name a real calendar date
  with hours 00-23;
* text without a zone is UTC, a bare date is midnight UTC;
* anything else gives null.

Validation is one regular expression (ranges included) plus a calendar check
that only matters for days 29 to 31.  The instant of valid text comes from Spark's own timestamp
cast after a zone is made explicit, so the session time zone never applies.
Everything stays a built-in expression, code-generated on the executors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME_PATTERN = (
    r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
    r"(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?)?\z"
)

_SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_time(c) -> Column:
    """True when the text is a valid ISO-8601 date or date-time (see module doc)."""
    text = _col(c)
    real_day = ((F.substring(text, 9, 2) <= F.lit("28"))
                | F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull())
    return F.coalesce(text.rlike(ISO_TIME_PATTERN) & real_day, F.lit(False))


def _with_zone(text: Column) -> Column:
    """The text with an explicit UTC zone when it has none."""
    n = F.length(text)
    zoned = text.endswith("Z") | ((n > 19) & F.substring(text, -6, 1).isin("+", "-"))
    return (F.when(n == 10, F.concat(text, F.lit("T00:00:00Z")))
            .when(zoned, text)
            .otherwise(F.concat(text, F.lit("Z"))))


def utc_instant(c) -> Column:
    """The instant of valid text as a TIMESTAMP (microseconds), or null."""
    text = _col(c)
    return F.when(is_iso_time(text), F.try_to_timestamp(_with_zone(text)))


def epoch_micros(c) -> Column:
    """UTC microseconds since 1970-01-01 of valid text (sub-microsecond digits dropped)."""
    return F.unix_micros(utc_instant(c))


def epoch_seconds(c) -> Column:
    """Whole UTC seconds since 1970-01-01 of valid text (floor), or null."""
    return F.unix_seconds(utc_instant(c))


def epoch_nanos(c) -> Column:
    """UTC nanoseconds since 1970-01-01 of valid text, exact for 9-digit fractions.

    A decimal, since a BIGINT only reaches the years 1677 to 2262.
    """
    text = _col(c)
    fraction = F.regexp_extract(text, r"^.{19}\.(\d{1,9})", 1)
    sub_micro = F.substring(F.rpad(fraction, 9, "0"), 7, 3).try_cast("long")
    nanos = epoch_micros(text).cast("decimal(19,0)") * 1000 + F.coalesce(sub_micro, F.lit(0))
    return nanos.cast("decimal(22,0)")


def utc_date(c) -> Column:
    """UTC calendar date of the text, or null."""
    day = F.floor(epoch_seconds(c) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def utc_month(c) -> Column:
    """First day of the UTC month of the text, or null.

    ``2022-01-01T00:30:00.000+01:00`` is 2021-12-31T23:30Z, so its month is
    2021-12-01 although the local text reads January.
    """
    return F.trunc(utc_date(c), "month")


def utc_hour(c) -> Column:
    """UTC hour of day (0 to 23) of the text, or null."""
    seconds_of_day = F.pmod(epoch_seconds(c), F.lit(_SECONDS_PER_DAY))
    return F.floor(seconds_of_day / F.lit(3600)).cast("int")

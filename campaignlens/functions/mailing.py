"""Mailing type and engagement threshold flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mailing type labels: city-personalised mailings and general news mailings.
VILLE = "VILLE"
ACTU = "ACTU"

# Personalisation marker whose presence in a subject makes a mailing city-specific.
CITY_MARKER = "contact.VILLE"

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is.

    SQL ``LIKE`` in the original reports ignores ASCII case only, so a dotted
    capital I or other non-ASCII letters must not fold.
    """
    return F.translate(_col(c), _ASCII_UPPER, _ASCII_LOWER)


def has_marker(subject, marker: str = CITY_MARKER) -> Column:
    """True when the subject contains the marker, ASCII case ignored; false for null."""
    needle = marker.translate(str.maketrans(_ASCII_UPPER, _ASCII_LOWER))
    return F.coalesce(ascii_lower(subject).contains(needle), F.lit(False))


def classify_mailing(subject, marker: str = CITY_MARKER) -> Column:
    """``VILLE`` for a city-personalised subject, else ``ACTU`` (also for null)."""
    return F.when(has_marker(subject, marker), F.lit(VILLE)).otherwise(F.lit(ACTU))


def threshold_flag(total, threshold: int) -> Column:
    """1 when the count reaches the threshold, else 0."""
    return F.when(_col(total) >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")

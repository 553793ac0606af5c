"""Column expressions shared by the jobs; all run inside the JVM."""

from campaignlens.functions.mailing import (
    ACTU,
    VILLE,
    ascii_lower,
    classify_mailing,
    has_marker,
    threshold_flag,
)
from campaignlens.functions.times import (
    epoch_micros,
    epoch_nanos,
    epoch_seconds,
    is_iso_time,
    utc_date,
    utc_hour,
    utc_instant,
    utc_month,
)
from campaignlens.functions.text import subject_marker_names, url_host

__all__ = [
    "ACTU",
    "VILLE",
    "ascii_lower",
    "classify_mailing",
    "epoch_micros",
    "epoch_nanos",
    "epoch_seconds",
    "has_marker",
    "is_iso_time",
    "subject_marker_names",
    "threshold_flag",
    "url_host",
    "utc_date",
    "utc_hour",
    "utc_instant",
    "utc_month",
]

"""Strict ISO-8601 parsing of time text."""

import datetime as dt

import pytest

from campaignlens.functions import epoch_nanos, is_iso_time, utc_date, utc_hour, utc_month

CASES = [
    ("2022-03-10T09:00:00.000+01:00", True, dt.date(2022, 3, 10), 8, dt.date(2022, 3, 1)),
    ("2022-01-01T00:30:00.000+01:00", True, dt.date(2021, 12, 31), 23, dt.date(2021, 12, 1)),
    ("2021-12-31T23:30:00.000-02:00", True, dt.date(2022, 1, 1), 1, dt.date(2022, 1, 1)),
    ("2022-03-10T09:00:00Z", True, dt.date(2022, 3, 10), 9, dt.date(2022, 3, 1)),
    ("2022-03-10T09:00:00", True, dt.date(2022, 3, 10), 9, dt.date(2022, 3, 1)),
    ("2022-03-10T09:00:00.123456789Z", True, dt.date(2022, 3, 10), 9, dt.date(2022, 3, 1)),
    ("2022-12-31", True, dt.date(2022, 12, 31), 0, dt.date(2022, 12, 1)),
    ("undefined", False, None, None, None),
    ("2022-02-30", False, None, None, None),
    ("2022-03-10T24:00:00Z", False, None, None, None),
    ("2022-03-10 09:00:00", False, None, None, None),
    ("2022-03-10T09:00:00.0000000001Z", False, None, None, None),
    ("", False, None, None, None),
    (None, False, None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "Asia/Tokyo"])
def test_parse_cases(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
        got = df.select(is_iso_time("t"), utc_date("t"), utc_hour("t"), utc_month("t")).collect()
        assert [tuple(r) for r in got] == [c[1:] for c in CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_nanos_is_exact(spark):
    df = spark.createDataFrame([("1970-01-01T00:00:01.000000001Z",), ("1970-01-01T01:00:00+01:00",),
                                ("2022-01-01T00:00:00.5Z",)], "t string")
    got = [r[0] for r in df.select(epoch_nanos("t")).collect()]
    assert got == [1_000_000_001, 0, 1_640_995_200_500_000_000]


def test_epoch_nanos_covers_all_years(spark):
    df = spark.createDataFrame([("0001-01-01",), ("9999-12-31T23:59:59.999999999Z",)], "t string")
    got = [r[0] for r in df.select(epoch_nanos("t")).collect()]
    assert got == [-62_135_596_800 * 10**9, 253_402_300_800 * 10**9 - 1]

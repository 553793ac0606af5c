"""Property tests against plain-Python versions, on generated inputs.

Generated times, bodies, ids and URLs are made up.
"""

import calendar
import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from campaignlens.functions import epoch_nanos, is_iso_time, utc_hour, utc_month
from campaignlens.sources import sinks
from helpers import bag

PATTERN = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?"
    r"(Z|[+-]\d{2}:\d{2})?)?")


def python_nanos(text):
    """Epoch nanoseconds of strict ISO-8601 text, or None."""
    m = PATTERN.fullmatch(text or "")
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        day = dt.date(int(y), int(mo), int(d))
    except ValueError:
        return None
    hh, mi, ss = int(hh or 0), int(mi or 0), int(ss or 0)
    if hh > 23 or mi > 59 or ss > 59:
        return None
    offset = 0
    if zone and zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if om > 59 or (oh, om) > (18, 0):
            return None
        offset = (oh * 3600 + om * 60) * (1 if zone[0] == "+" else -1)
    seconds = calendar.timegm(day.timetuple()) + hh * 3600 + mi * 60 + ss - offset
    return seconds * 10**9 + int((frac or "").ljust(9, "0"))


digits = st.integers(0, 99).map(lambda n: f"{n:02d}")
times = st.builds(
    lambda y, mo, d, clock, hh, mi, ss, frac, zone: (
        f"{y:04d}-{mo}-{d}" + (f"T{hh}:{mi}:{ss}{frac}{zone}" if clock else "")),
    st.integers(1971, 2099), digits, digits, st.booleans(), digits, digits, digits,
    st.one_of(st.just(""), st.integers(1, 10).flatmap(
        lambda k: st.text("0123456789", min_size=k, max_size=k).map(lambda s: "." + s))),
    st.one_of(st.just(""), st.just("Z"), st.builds(
        lambda s, h, m: f"{s}{h}:{m}", st.sampled_from("+-"), digits, digits)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(times, min_size=20, max_size=60))
def test_time_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(is_iso_time("t"), epoch_nanos("t"), utc_hour("t"), utc_month("t")).collect()
    for text, row in zip(texts, got):
        nanos = python_nanos(text)
        assert row[0] == (nanos is not None), text
        assert row[1] == nanos, text
        if nanos is not None:
            instant = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=nanos // 1000)
            assert row[2] == instant.hour, text
            assert row[3] == instant.date().replace(day=1), text


item_time = st.sampled_from(["2022-03-10T09:00:00Z", "2022-05-01T10:30:00.123+02:00"])
counts = st.one_of(st.none(), st.integers(0, 5))
urls = st.one_of(st.none(), st.just(""), st.just("https://example.org/a?x=1"))
bodies = st.fixed_dictionaries({}, optional={
    "delivered": st.lists(st.fixed_dictionaries(
        {"campaignId": st.integers(1, 9), "eventTime": item_time}), max_size=3),
    "opened": st.lists(st.fixed_dictionaries(
        {"campaignId": st.integers(1, 9), "count": counts, "eventTime": item_time,
         "ip": st.just("198.51.100.7")}), max_size=3),
    "clicked": st.lists(st.fixed_dictionaries(
        {"campaignId": st.integers(1, 9)},
        optional={"links": st.lists(st.fixed_dictionaries(
            {"count": counts, "eventTime": item_time, "url": urls}), max_size=3)}), max_size=3),
    "softBounces": st.just([]),
})


def python_flatten(contact, body):
    rows = []
    for d in body.get("delivered") or []:
        rows.append((contact, d["campaignId"], None, d["eventTime"], None, "delivered"))
    for o in body.get("opened") or []:
        rows.append((contact, o["campaignId"], o["count"] or None, o["eventTime"], None, "opened"))
    for c in body.get("clicked") or []:
        for link in c.get("links") or []:
            rows.append((contact, c["campaignId"], link["count"] or None, link["eventTime"],
                         link["url"] or None, "clicked"))
    return rows


def test_partition_merge_replay_is_idempotent(spark, scratch):
    updates = spark.createDataFrame(
        [(1, "a", 10, 0), (2, "b", 20, 1), (3, "c", 30, 1)], "k long, v string, n long, bucket int")
    target = f"{scratch}/table"
    sinks.merge_partitions(spark, updates, target, f"{scratch}/s1", ("k",), ("bucket",))
    change = spark.createDataFrame([(2, "B", 21, 1)], "k long, v string, n long, bucket int")
    sinks.merge_partitions(spark, change, target, f"{scratch}/s2", ("k",), ("bucket",))
    first = bag(spark.read.parquet(target).collect())
    sinks.merge_partitions(spark, change, target, f"{scratch}/s3", ("k",), ("bucket",))
    assert bag(spark.read.parquet(target).collect()) == first
    assert first == bag([(1, "a", 10, 0), (2, "B", 21, 1), (3, "c", 30, 1)])


def test_merge_replaces_keys_with_null_parts(spark, scratch):
    schema = "k long, month date, total long, bucket int"
    first = spark.createDataFrame([(1, None, 2, 0), (1, dt.date(2022, 1, 1), 3, 0)], schema)
    target = f"{scratch}/table"
    sinks.merge_partitions(spark, first, target, f"{scratch}/s1", ("k", "month"), ("bucket",))
    update = spark.createDataFrame([(1, None, 5, 0)], schema)
    sinks.merge_partitions(spark, update, target, f"{scratch}/s2", ("k", "month"), ("bucket",))
    assert bag(spark.read.parquet(target).collect()) == bag(
        [(1, None, 5, 0), (1, dt.date(2022, 1, 1), 3, 0)])
    by_key = f"{scratch}/keyed"
    sinks.merge_by_key(spark, first, by_key, f"{scratch}/s3", ("k", "month"), "t")
    sinks.merge_by_key(spark, update, by_key, f"{scratch}/s4", ("k", "month"), "t")
    assert bag(spark.read.parquet(by_key).collect()) == bag(
        [(1, None, 5, 0), (1, dt.date(2022, 1, 1), 3, 0)])

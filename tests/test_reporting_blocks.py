"""The report building blocks on small made-up rows."""

import datetime as dt

from campaignlens.operators import reporting as r
from helpers import bag


def test_sent_range_compares_text(spark):
    df = spark.createDataFrame([("2022-12-31",), ("2022-12-31T09:00:00Z",), ("2022-01-01T00:00:00Z",),
                                ("2021-12-31T23:59:59Z",)], "sentDate string")
    got = [x[0] for x in r.filter_sent_range(df, "2022-01-01", "2022-12-31").collect()]
    assert sorted(got) == ["2022-01-01T00:00:00Z", "2022-12-31"]


def test_event_type_is_exact(spark):
    df = spark.createDataFrame([("opened",), ("Opened",), ("opened ",), (None,)], "type string")
    assert r.filter_event_type(df, "opened").count() == 1


def test_join_pairs_every_campaign_row(spark):
    events = spark.createDataFrame([(1, 10), (1, 10), (2, 11)], "contactId long, campaignId long")
    buckets = spark.createDataFrame([(10, "a"), (10, "b")], "id long, tag string")
    assert bag(r.join_events_campaigns(events, buckets).collect()) == bag(
        [(10, 1, "a"), (10, 1, "a"), (10, 1, "b"), (10, 1, "b")])


def test_grouping_levels(spark):
    months = [dt.date(2022, m, 1) for m in range(1, 13)]
    pairs = spark.createDataFrame(
        [(1, m, "ACTU") for m in months for _ in range(5)]
        + [(2, m, "ACTU") for m in months[:11]] + [(2, None, "ACTU")],
        "contactId long, month date, type_mailing string")
    monthly = r.count_by_contact_month(pairs, by=("type_mailing",), name="n")
    flags = r.sum_flags_by_contact(monthly, "n", {"m1": 1, "m5": 5}, by=("type_mailing",))
    assert bag(flags.collect()) == [(1, "ACTU", 12, 12), (2, "ACTU", 12, 0)]
    full = r.flag_all_months(flags, ("m1", "m5"), 12)
    by_type = r.count_by_mailing_type(full, "contacts", {"all1": "m1", "all5": "m5"})
    assert by_type.collect()[0][1:] == (2, 2, 1)


def test_distinct_contacts_and_sort(spark):
    pairs = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (1, "B")],
                                  "contactId long, type_mailing string")
    assert bag(r.count_distinct_contacts(pairs, ["type_mailing"], "n").collect()) == [
        ("A", 2), ("B", 1)]
    rows = spark.createDataFrame([(2, dt.date(2022, 1, 1)), (1, None), (1, dt.date(2021, 12, 1))],
                                 "contactId long, month date")
    assert [tuple(x) for x in r.sort_contact_month(rows).collect()] == [
        (1, None), (1, dt.date(2021, 12, 1)), (2, dt.date(2022, 1, 1))]

"""Hand-derived cases for flattening, dates, mailing types and the twelve-month rule.

All ids, subjects, times and addresses below are made up for the tests.
"""

import datetime as dt

import pytest

from campaignlens import schemas
from campaignlens.plans import reports
from helpers import bag

D = dt.date

# Statistics body of one made-up contact (IP from the documentation range).
BODY = (
    '{"delivered": [{"campaignId": 10, "eventTime": "2022-03-10T09:00:00Z"}],'
    ' "opened": [{"campaignId": 10, "count": 0, "eventTime": "2022-03-10T10:00:00Z",'
    ' "ip": "192.0.2.1"}],'
    ' "clicked": [{"campaignId": 10, "links": ['
    '{"count": 2, "eventTime": "2022-03-10T10:01:00Z", "url": "https://example.org/a"},'
    '{"count": 1, "eventTime": "2022-03-10T10:02:00Z", "url": ""}]},'
    ' {"campaignId": 11, "links": []}]}'
)

FLAT = [
    (1, 10, None, "2022-03-10T09:00:00Z", None, "delivered"),
    (1, 10, None, "2022-03-10T10:00:00Z", None, "opened"),
    (1, 10, 2, "2022-03-10T10:01:00Z", "https://example.org/a", "clicked"),
    (1, 10, 1, "2022-03-10T10:02:00Z", None, "clicked"),
]


def responses(spark, *bodies):
    rows = [(1, "2022-01-01", "2022-03-31", dt.datetime(2023, 3, 20), b) for b in bodies]
    return spark.createDataFrame(rows, schemas.STAT_RESPONSES)


def campaigns_df(spark, rows):
    full = [(i, f"n{i}", sent, subject, True, "classic", "sent") for i, sent, subject in rows]
    return spark.createDataFrame(full, schemas.CAMPAIGNS)


def events_df(spark, rows):
    out = []
    for contact, campaign, kind, count, times in rows:
        out += [(contact, campaign, count, "2022-03-10T10:00:00Z", None, kind)] * times
    return spark.createDataFrame(out, schemas.EVENTS)


BOUNDARY_CAMPAIGNS = [
    (1, "2022-01-01T00:30:00.000+01:00", "Hello"),
    (2, "2022-03-10T09:00:00.000+01:00", "News {{ contact.VILLE }}"),
    (3, "2022-03-20T09:00:00.000+01:00", "News {{ CONTACT.ville }}"),
    (4, "2022-03-25T09:00:00.000+01:00", "News contact_VILLE"),
    (5, "2022-12-31T09:00:00.000+01:00", "Year end"),
    (6, "2022-12-31", "Date only"),
    (7, "2023-03-12T09:00:00.000+01:00", "Last day"),
    (8, "2021-12-31T23:30:00.000-02:00", "Early"),
]

BOUNDARY_EVENTS = [
    (1, 1, "opened", 1, 1), (1, 2, "opened", 1, 3), (1, 3, "opened", 9, 1),
    (1, 4, "opened", 1, 1), (2, 2, "opened", 9, 1), (2, 5, "opened", 1, 1),
    (2, 6, "opened", 1, 1), (3, 7, "opened", 1, 1), (3, 8, "opened", 1, 1),
    (3, 99, "opened", 1, 1), (3, 2, "clicked", 1, 1), (1, 2, "delivered", None, 2),
    (1, 4, "delivered", None, 1), (2, 3, "delivered", None, 1), (3, 5, "delivered", None, 1),
    (3, 99, "delivered", None, 1),
]


@pytest.fixture()
def boundary(spark):
    return events_df(spark, BOUNDARY_EVENTS), campaigns_df(spark, BOUNDARY_CAMPAIGNS)


def test_monthly_opens_dates_and_rows(boundary):
    got = reports.monthly_opens(*boundary).collect()
    assert [tuple(r) for r in got] == [
        (1, D(2021, 12, 1), 1, 1, 0), (1, D(2022, 3, 1), 5, 1, 1),
        (2, D(2022, 3, 1), 1, 1, 0), (2, D(2022, 12, 1), 2, 1, 0)]


def test_active_months(boundary):
    assert bag(reports.active_months(*boundary).collect()) == [(1, 2, 1), (2, 2, 0)]


def test_loyal_readers_types(boundary):
    assert bag(reports.loyal_readers(*boundary).collect()) == [("ACTU", 2, 0, 0), ("VILLE", 2, 0, 0)]


def test_delivered_reach(boundary):
    assert bag(reports.delivered_reach(*boundary).collect()) == [(1, "ACTU"), (2, "VILLE")]


def test_send_month_does_not_depend_on_session_zone(spark, boundary):
    before = reports.campaign_send_months(boundary[1]).collect()
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert reports.campaign_send_months(boundary[1]).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dotted_capital_i_is_not_the_marker(spark):
    df = campaigns_df(spark, [(1, "2022-02-01", "Fada {{ contact.VİLLE }}"),
                              (2, "2022-02-01", "x CoNtAcT.vIlLe y"),
                              (3, "2022-02-01", None)])
    got = {r.id: r.type_mailing for r in reports.campaign_send_months(df).collect()}
    assert got == {1: "ACTU", 2: "VILLE", 3: "ACTU"}


def twelve_months(spark):
    camps = [(100 + m, f"2022-{m:02d}-15T09:00:00Z", "News") for m in range(1, 13)]
    camps += [(100, "2022-01-01T00:30:00.000+01:00", "News"),
              (206, "2022-06-15", "Ville {{ contact.VILLE }}")]
    opens = {
        1: (list(range(101, 113)), 5),
        2: (list(range(101, 113)), 1),
        3: (list(range(101, 112)), 1),
        4: (list(range(100, 113)), 1),
        5: ([100] + list(range(102, 113)), 1),
        6: ([c for c in range(101, 113) if c != 106] + [206], 1),
    }
    ev = [(c, k, "opened", 1, n) for c, (ks, n) in opens.items() for k in ks]
    return events_df(spark, ev), campaigns_df(spark, camps)


def test_twelve_month_rule(spark):
    events, campaigns = twelve_months(spark)
    assert bag(reports.active_months(events, campaigns).collect()) == [
        (1, 12, 12), (2, 12, 0), (3, 11, 0), (4, 13, 0), (5, 12, 0), (6, 12, 0)]
    assert bag(reports.loyal_readers(events, campaigns).collect()) == [
        ("ACTU", 6, 3, 1), ("VILLE", 1, 0, 0)]
    assert reports.delivered_reach(events, campaigns).collect() == []


def test_repeated_campaign_listing_multiplies(spark):
    camps = campaigns_df(spark, [(1, "2022-02-01T10:00:00Z", "a"), (1, "2022-02-01T10:00:00Z", "a")])
    ev = events_df(spark, [(7, 1, "opened", 1, 2)])
    got = reports.monthly_opens(ev, camps).select("total").first()[0]
    assert got == 4


def test_monthly_opens_invariants(spark):
    events, campaigns = twelve_months(spark)
    rows = reports.monthly_opens(events, campaigns).collect()
    assert all(r.open_1 == 1 for r in rows)
    am = reports.active_months(events, campaigns).collect()
    assert all(r.months_open_5 <= r.months_open_1 for r in am)
    for r in reports.loyal_readers(events, campaigns).collect():
        assert r[2] <= r[1] and r[3] <= r[1]


def test_results_do_not_depend_on_partitioning(spark, boundary):
    events, campaigns = boundary
    base = bag(reports.loyal_readers(events, campaigns).collect())
    assert bag(reports.loyal_readers(events.repartition(5), campaigns.repartition(3))
               .collect()) == base

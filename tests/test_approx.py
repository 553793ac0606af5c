"""Approximate jobs meet their error bounds against exact brute-force answers."""

from collections import Counter

from campaignlens.plans import approx, engagement, reports, timing
from campaignlens.sources import listings
from campaignlens.sources.tables import read_table
from conftest import data_dir


def inputs(spark, name="sf0.01"):
    events = read_table(spark, data_dir(name), "campaign_events")
    campaigns = listings.sent_campaigns(read_table(spark, data_dir(name), "campaign_pages"))
    return events, campaigns


def test_approx_reach_within_five_percent(spark):
    events, campaigns = inputs(spark)
    exact = {r.type_mailing: r[0] for r in reports.delivered_reach(events, campaigns).collect()}
    est = {r.type_mailing: r.reach_estimate
           for r in approx.approx_delivered_reach(events, campaigns).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_openers_within_five_percent(spark):
    events, _ = inputs(spark)
    opens = [r for r in events.collect() if r.type == "opened"]
    exact = Counter()
    for c, k in {(r.campaignId, r.contactId) for r in opens}:
        exact[c] += 1
    est = {r.campaignId: r.openers_estimate
           for r in approx.approx_campaign_openers(events).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_bounds(spark):
    events, campaigns = inputs(spark, "odd")
    delays = {}
    for r in timing.open_delays(events, campaigns).collect():
        delays.setdefault(r.campaignId, []).append(r.delay)
    for r in timing.approx_open_delay_quantiles(events, campaigns).collect():
        d = delays[r.campaignId]
        assert r.openers == len(d)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(x <= v for x in d) >= (q - 0.01) * len(d)
            assert sum(x < v for x in d) <= (q + 0.01) * len(d)


def test_frequent_links_bounds(spark):
    events, _ = inputs(spark)
    links = Counter(r.link for r in engagement.valid_clicks(events).collect())
    n = sum(links.values())
    got = {r.link: r.est_rows for r in engagement.frequent_links(events).collect()}
    for link, rows in links.items():
        if rows >= 0.001 * n:
            assert link in got and abs(got[link] - rows) <= 0.0005 * n
        if rows < 0.0005 * n:
            assert link not in got


def test_openers_hold_no_full_sketch_for_every_campaign(spark):
    events = spark.createDataFrame([(7, 1, "opened"), (8, 1, "opened"), (7, 2, "delivered"), (None, 3, "opened")],
                                   "contactId BIGINT, campaignId BIGINT, type STRING")
    openers = approx.approx_campaign_openers(events)
    assert {tuple(r) for r in openers.collect()} == {(1, 2.0), (3, 0.0)}
    # A plain hash aggregate keeps a buffer of fixed size for each group until its task ends.
    plan = openers._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan

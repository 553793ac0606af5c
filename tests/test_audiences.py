"""Audience overlap, clusters and send pressure on small made-up event tables."""

import random
from collections import defaultdict

import pytest

from campaignlens import schemas
from campaignlens.operators.components import with_components
from campaignlens.plans import audiences, deliverability, timing
from campaignlens.plans.links import html_links
from helpers import bag


def opens(spark, pairs):
    return spark.createDataFrame([(c, k, 1, "2022-02-01", None, "opened") for k, c in pairs], schemas.EVENTS)


@pytest.mark.parametrize("min_shared", [1, 3, 20])
def test_no_pair_is_lost_with_very_active_contacts(spark, min_shared):
    rng = random.Random(min_shared)
    # Contacts 0 to 3 open every campaign, and hold over a third of all rows.
    pairs = [(k, c) for k in range(40) for c in range(4)]
    pairs += [(k, rng.randint(4, 200)) for k in range(40) for _ in range(rng.choice([2, 6, 60]))]
    openers = defaultdict(set)
    for k, c in pairs:
        openers[k].add(c)
    want = [(a, b, len(openers[a]), len(openers[b]), n, n / len(openers[a] | openers[b]))
            for a in openers for b in openers
            if a < b and (n := len(openers[a] & openers[b])) >= min_shared]
    events = opens(spark, pairs + pairs[:50])
    assert bag(audiences.audience_overlap(events, min_shared).collect()) == bag(want)


def test_clusters_reach_through_chains(spark):
    chain = list(range(60))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:]), (70, 71), (71, 70), (72, 72)]
    found = with_components(spark.createDataFrame([(k,) for k in [*range(60), 70, 71, 72]], "node long"),
                            spark.createDataFrame(links, "a long, b long")).collect()
    assert bag(found) == bag([(k, 0, 60) for k in range(60)] + [(70, 70, 2), (71, 70, 2), (72, 72, 1)])


def test_pressure_counts_up_to_the_exact_week_and_no_ties(spark):
    sent = [(1, "2022-02-01T10:00:00Z"), (2, "2022-02-08T11:00:00+01:00"), (3, "2022-02-08T10:00:00Z"),
            (4, "2022-02-08T10:00:00.000001Z"), (4, "2022-02-20"), (5, "undefined"), (6, "2022-03-20")]
    rows = [(7, k, None, time, None, "delivered") for k, time in sent]
    rows += [(7, k, 1, "undefined", None, "opened") for k in (2, 4, 4, 5)]
    # Campaigns 2 and 3 come exactly a week after 1 and together; 4 just later.
    found = timing.send_pressure_response(spark.createDataFrame(rows, schemas.EVENTS)).collect()
    assert bag(found) == bag([(0, 2, 0, 0.0), (1, 2, 1, 0.5), (2, 1, 1, 1.0)])


def test_links_of_a_mail(spark):
    html = ('<A class="x"\n HREF="http://a/?x=1&amp;y=2">one</A><a name="t">none</a><a href="">empty</a>'
            '<abbr href="no"><a data-href="no" title=""><a href="http://b/" href="c">two</a>')
    row = spark.createDataFrame([(html,)], "html string").select(html_links("html")).first()
    assert row[0] == ["http://a/?x=1&y=2", "http://b/"]


def test_suppression_list_replaces_the_old_one(spark, scratch):
    def problems(*rows):
        return spark.createDataFrame([(c, "2022-01-01", "2022-03-31", None, *r) for c, *r in rows],
                                     schemas.PROBLEM_RESPONSES)

    pages = spark.createDataFrame([(0, 9, None, 2, [
        (1, None, True, None, None, None, None, None), (1, None, False, None, None, None, None, None),
        (2, None, None, None, None, None, None, None)])], schemas.CONTACT_PAGES)
    nowhere = [(None, None)]
    for tag, rows in enumerate(([(5, nowhere, None, None, None)],
                                [(3, None, nowhere, [], [None]), (4, [None], None, nowhere, nowhere)])):
        deliverability.write_suppression_list(pages, problems(*rows), f"{scratch}/list", f"{scratch}/{tag}")
    assert bag(spark.read.parquet(f"{scratch}/list").collect()) == bag(
        [(1, True, False, False, False), (4, False, False, True, True)])

"""List quality: bounces, complaints and unsubscriptions, and who must not be mailed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.plans import oracle
from campaignlens.sources import listings, sinks

#: Arrays of a problem response, and the flag that an entry in each gives a contact.
PROBLEMS = {"hardBounces": "hard_bounced", "softBounces": "soft_bounced",
            "complaints": "complained", "unsubscriptions": "unsubscribed"}
#: Problems after which a contact must not be mailed again.
LASTING = ("hard_bounced", "complained", "unsubscribed")


def _flags(*names: str):
    """Whether any row of a group has each problem."""
    return [F.max(F.col("problem") == name).alias(name) for name in names]


def campaign_problems(problem_responses: DataFrame) -> DataFrame:
    """``campaignId, contactId, problem`` of every entry that names a campaign."""
    def named(array: str, problem: str):
        return F.transform(f"{array}.campaignId", lambda c: F.struct(
            c.alias("campaignId"), F.lit(problem).alias("problem")))

    entries = F.flatten(F.array_compact(F.array(*[named(*item) for item in PROBLEMS.items()])))
    return (problem_responses.select("contactId", F.inline(entries))
            .where(F.col("campaignId").isNotNull()))


def campaign_deliverability(campaigns: DataFrame, events: DataFrame,
                            problem_responses: DataFrame) -> DataFrame:
    """Bounces, complaints and unsubscriptions per sent campaign, as contacts and rates.

    Everything is reduced to one row per campaign and contact first, so retries
    and repeated responses count once.  A rate without a delivery is null.
    """
    delivered = events.where(F.col("type") == F.lit("delivered")).select(
        "contactId", "campaignId", F.lit("delivered").alias("problem"))
    per_contact = delivered.union(campaign_problems(problem_responses)).groupBy(
        "campaignId", "contactId").agg(*_flags("delivered", *PROBLEMS.values()))
    bounced = F.col("hard_bounced") | F.col("soft_bounced")
    counts = per_contact.groupBy("campaignId").agg(
        *[F.count_if(F.col(c)).alias(c) for c in ("delivered", *PROBLEMS.values())],
        F.count_if(bounced).alias("bounced"),
        F.count_if(bounced | F.col("delivered")).alias("attempted"))
    sent = campaigns.select(F.col("id").alias("campaignId")).distinct()

    def rate(part: str, whole: str, name: str):
        return F.try_divide(F.col(part), F.col(whole)).cast("double").alias(name)

    return counts.join(sent, "campaignId", "left_semi").select(
        "campaignId", "delivered", *PROBLEMS.values(), rate("bounced", "attempted", "bounce_rate"),
        rate("complained", "delivered", "complaint_rate"),
        rate("unsubscribed", "delivered", "unsubscribe_rate"))


def suppression_list(contact_pages: DataFrame, problem_responses: DataFrame) -> DataFrame:
    """Contacts that the next mailing must leave out, each with all its reasons.

    A contact is blacklisted when any listing says so.  A hard bounce, complaint
    or unsubscription counts whatever campaign it names, also none; soft bounces
    don't.  Contacts missing from the contact list are kept.
    """
    listed = listings.contact_elements(contact_pages, "emailBlacklisted").where("emailBlacklisted").select(
        "contactId", F.lit("blacklisted").alias("problem"))
    reasons = F.array_compact(F.array(*[
        F.when(F.exists(array, lambda entry: entry.isNotNull()), F.lit(kind))
        for array, kind in PROBLEMS.items() if kind in LASTING]))
    problems = problem_responses.select("contactId", F.explode(reasons).alias("problem"))
    return listed.union(problems).groupBy("contactId").agg(*_flags("blacklisted", *LASTING))


def write_suppression_list(contact_pages: DataFrame, problem_responses: DataFrame, path: str,
                           staging_path: str) -> sinks.WriteResult:
    """Replace the stored suppression list; an empty new one leaves the old in place."""
    rows = suppression_list(contact_pages, problem_responses)
    return sinks.stage_table(rows, staging_path, "suppression_list", rows.columns).replace(path)


_ENTRIES = " UNION ALL ".join(
    f"SELECT contactId, e.campaignId AS campaignId, '{kind}' AS problem, e IS NULL AS nothing "
    f"FROM (SELECT contactId, unnest({array}) AS e FROM problem_responses) u"
    for array, kind in PROBLEMS.items())

CAMPAIGN_DELIVERABILITY_SQL = f"""
WITH p AS (SELECT contactId, campaignId, problem FROM ({_ENTRIES}) e WHERE campaignId IS NOT NULL
           UNION ALL SELECT contactId, campaignId, 'delivered' FROM campaign_events WHERE type = 'delivered'),
c AS (SELECT campaignId, {', '.join(
    f"count(DISTINCT contactId) FILTER (WHERE problem = '{k}') AS {k}" for k in ("delivered", *PROBLEMS.values()))},
        count(DISTINCT contactId) FILTER (WHERE problem IN ('hard_bounced', 'soft_bounced')) AS bounced,
        count(DISTINCT contactId) FILTER (WHERE problem IN ('hard_bounced', 'soft_bounced', 'delivered')) AS tried
      FROM p WHERE campaignId IN (SELECT id FROM ({oracle.SENT_CAMPAIGNS}) s) GROUP BY campaignId)
SELECT campaignId, delivered, {', '.join(PROBLEMS.values())}, bounced / nullif(tried, 0)::DOUBLE AS bounce_rate,
       complained / nullif(delivered, 0)::DOUBLE AS complaint_rate,
       unsubscribed / nullif(delivered, 0)::DOUBLE AS unsubscribe_rate
FROM c
"""

SUPPRESSION_LIST_SQL = f"""
WITH r AS (SELECT contactId, problem FROM ({_ENTRIES}) e WHERE NOT nothing AND problem <> 'soft_bounced'
           UNION ALL SELECT c.id, 'blacklisted' FROM (SELECT unnest(contacts) AS c FROM contact_pages) u
           WHERE c.emailBlacklisted)
SELECT contactId, {', '.join(f"bool_or(problem = '{k}') AS {k}" for k in ("blacklisted", *LASTING))}
FROM r GROUP BY contactId
"""

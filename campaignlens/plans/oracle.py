"""DuckDB SQL fragments used to state what the jobs compute.

Each job module keeps, beside its code, a DuckDB query over the input tables
(registered as views under their table names) that returns the same rows.
The tests run both and compare.  These fragments spell the shared rules once:
the strict ISO-8601 time text, its UTC instant, and the mailing type.
"""

ISO_TIME_REGEX = (
    r"\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
    r"(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?)?"
)


def utc_timestamp(x: str) -> str:
    """UTC TIMESTAMP of a valid time text, NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{ISO_TIME_REGEX}') "
        f"AND TRY_CAST(substr({x}, 1, 10) AS DATE) IS NOT NULL "
        f"THEN timezone('UTC', TRY_CAST(CASE WHEN length({x}) = 10 THEN {x} || 'T00:00:00Z' "
        f"WHEN regexp_matches({x}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {x} "
        f"ELSE {x} || 'Z' END AS TIMESTAMPTZ)) END)"
    )


def utc_month(x: str) -> str:
    return f"CAST(date_trunc('month', {utc_timestamp(x)}) AS DATE)"


def utc_date(x: str) -> str:
    return f"CAST({utc_timestamp(x)} AS DATE)"


def epoch_seconds(x: str) -> str:
    """Floor of the UTC epoch seconds (fraction dropped)."""
    return f"CAST(floor(epoch({utc_timestamp(x)})) AS BIGINT)"


def type_mailing(x: str) -> str:
    return (
        f"(CASE WHEN coalesce(contains(translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
        f"'abcdefghijklmnopqrstuvwxyz'), 'contact.ville'), false) "
        f"THEN 'VILLE' ELSE 'ACTU' END)"
    )


SENT_CAMPAIGNS = (
    "SELECT c.id AS id, c.name AS name, c.sentDate AS sentDate, c.subject AS subject, "
    "c.testSent AS testSent, c.type AS type, c.status AS status, c.modifiedAt AS modifiedAt "
    "FROM (SELECT unnest(campaigns) AS c FROM campaign_pages) AS u "
    "WHERE c.status = 'sent'"
)

BODY_STRUCTURE = (
    '{"delivered":[{"campaignId":"BIGINT","eventTime":"VARCHAR"}],'
    '"opened":[{"campaignId":"BIGINT","count":"BIGINT","eventTime":"VARCHAR"}],'
    '"clicked":[{"campaignId":"BIGINT","links":[{"count":"BIGINT","eventTime":"VARCHAR",'
    '"url":"VARCHAR"}]}]}'
)

DECODED = (
    "SELECT contactId, startDate, endDate, fetched_at, "
    f"json_transform(body, '{BODY_STRUCTURE}') AS j FROM stat_responses"
)

# Flattened and normalised events of every response, tagged with the request.
EXPORT_EVENTS = f"""
SELECT contactId, startDate, endDate, x.campaignId AS campaignId, CAST(NULL AS BIGINT) AS count,
       x.eventTime AS time, CAST(NULL AS VARCHAR) AS link, 'delivered' AS type
FROM (SELECT *, unnest(j.delivered) AS x FROM ({DECODED}) d0) d1
UNION ALL
SELECT contactId, startDate, endDate, x.campaignId, nullif(x.count, 0), x.eventTime,
       CAST(NULL AS VARCHAR), 'opened'
FROM (SELECT *, unnest(j.opened) AS x FROM ({DECODED}) d0) d1
UNION ALL
SELECT contactId, startDate, endDate, cid, nullif(l.count, 0), l.eventTime, nullif(l.url, ''),
       'clicked'
FROM (SELECT contactId, startDate, endDate, x.campaignId AS cid, unnest(x.links) AS l
      FROM (SELECT *, unnest(j.clicked) AS x FROM ({DECODED}) d0) d1) d2
"""

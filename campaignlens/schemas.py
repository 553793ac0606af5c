"""Declared schemas of every input and output table.

Inputs are never inferred: the saved API pages and responses are read with
these types, which also guarantees that fields the jobs must not keep (such as
IP addresses inside statistics bodies) are never materialised.
"""

from pyspark.sql import types as T

SENDER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

CAMPAIGN_ELEMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("testSent", T.BooleanType()),
    T.StructField("sentDate", T.StringType()),
    T.StructField("scheduledAt", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("modifiedAt", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("sender", SENDER),
    T.StructField("htmlContent", T.StringType()),
])

CONTACT_ATTRIBUTES = T.StructType([
    T.StructField("PRENOM", T.StringType()),
    T.StructField("VILLE", T.StringType()),
])

CONTACT_ELEMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("emailBlacklisted", T.BooleanType()),
    T.StructField("smsBlacklisted", T.BooleanType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("modifiedAt", T.StringType()),
    T.StructField("listIds", T.ArrayType(T.LongType())),
    T.StructField("attributes", CONTACT_ATTRIBUTES),
])

CONTACT_PAGES = T.StructType([
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("contacts", T.ArrayType(CONTACT_ELEMENT)),
])

CAMPAIGN_PAGES = T.StructType([
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("campaigns", T.ArrayType(CAMPAIGN_ELEMENT)),
])

STAT_RESPONSES = T.StructType([
    T.StructField("contactId", T.LongType()),
    T.StructField("startDate", T.StringType()),
    T.StructField("endDate", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

_PROBLEM = T.ArrayType(T.StructType([
    T.StructField("campaignId", T.LongType()),
    T.StructField("eventTime", T.StringType()),
]))

# The fields of a statistics response that are not engagement events, decoded.
PROBLEM_RESPONSES = T.StructType([
    T.StructField("contactId", T.LongType()),
    T.StructField("startDate", T.StringType()),
    T.StructField("endDate", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("hardBounces", _PROBLEM),
    T.StructField("softBounces", _PROBLEM),
    T.StructField("complaints", _PROBLEM),
    T.StructField("unsubscriptions", _PROBLEM),
])

FETCH_PERIODS = T.StructType([
    T.StructField("startDate", T.StringType()),
    T.StructField("endDate", T.StringType()),
])

# The stored events table: one row per delivery, open or clicked link.
EVENTS = T.StructType([
    T.StructField("contactId", T.LongType()),
    T.StructField("campaignId", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("type", T.StringType()),
])

# The stored campaigns table: the seven exported fields of a sent campaign.
CAMPAIGNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sentDate", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("testSent", T.BooleanType()),
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
])

DELIVERED_ITEM = T.StructType([
    T.StructField("campaignId", T.LongType()),
    T.StructField("eventTime", T.StringType()),
])

OPENED_ITEM = T.StructType([
    T.StructField("campaignId", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("eventTime", T.StringType()),
])

LINK_ITEM = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("url", T.StringType()),
])

CLICKED_ITEM = T.StructType([
    T.StructField("campaignId", T.LongType()),
    T.StructField("links", T.ArrayType(LINK_ITEM)),
])

# The engagement part of a statistics body.  Fields outside these types
# (ip, softBounces, unsubscriptions, code, message) are dropped by the parser.
STAT_BODY = T.StructType([
    T.StructField("delivered", T.ArrayType(DELIVERED_ITEM)),
    T.StructField("opened", T.ArrayType(OPENED_ITEM)),
    T.StructField("clicked", T.ArrayType(CLICKED_ITEM)),
])

ERROR_BODY = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Required columns of the two exported tables (NOT NULL in their DDL).
EVENTS_REQUIRED = ("contactId", "campaignId", "time", "type")
CAMPAIGNS_REQUIRED = ("id", "name", "sentDate", "subject", "type", "status")

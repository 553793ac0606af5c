"""Decoding of the saved statistics responses.

A response body is JSON text.  It is parsed with a declared schema in
``FAILFAST`` mode, so a malformed body fails the job instead of silently
looking like a contact without activity, and fields outside the schema (IP
addresses, soft bounces, unsubscriptions, error codes) are never
materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlens import schemas

REQUEST_KEY = ("contactId", "startDate", "endDate")


def parse_body(body, schema: T.StructType = schemas.STAT_BODY) -> Column:
    """The body parsed with ``schema``; a body that is not one JSON object fails the job.

    The parser stops after the first value of a text and takes an empty text for
    null.  So the body is parsed as the only element of an array, which an empty
    body, a second value or text after the first would break.
    """
    col = F.col(body) if isinstance(body, str) else body
    listed = F.from_json(F.concat(F.lit('{"b":['), col, F.lit("]}")),
                         T.StructType([T.StructField("b", T.ArrayType(schema))]),
                         {"mode": "FAILFAST"})
    whole = F.transform(F.array(listed["b"]), lambda b: F.when(F.size(b) == 1, b[0]).when(
        col.isNotNull(), F.raise_error(F.lit("a response body is not one JSON object"))))
    return whole[0]


def body_subschema(*arrays: str) -> T.StructType:
    """The statistics body schema restricted to some of its arrays."""
    return T.StructType([f for f in schemas.STAT_BODY.fields if f.name in arrays])


def decode_responses(responses: DataFrame, *arrays: str) -> DataFrame:
    """Request columns plus the decoded ``delivered``, ``opened`` and ``clicked`` arrays.

    With ``arrays`` only those are parsed, which lets the JSON parser skip the rest.
    """
    names = arrays or tuple(f.name for f in schemas.STAT_BODY.fields)
    parsed = parse_body("body", body_subschema(*names)).alias("b")
    keep = [c for c in responses.columns if c != "body"]
    return responses.select(*keep, parsed).select(*keep, *[F.col(f"b.{n}").alias(n)
                                                          for n in names])


def top_level_keys(body) -> Column:
    """Top-level field names of a JSON object body; null when it is not an object."""
    col = F.col(body) if isinstance(body, str) else body
    return F.json_object_keys(col)


def is_error_body(body) -> Column:
    """True when the body is a JSON object with a top-level ``code`` field."""
    return F.coalesce(F.array_contains(top_level_keys(body), "code"), F.lit(False))


def is_usable_body(body) -> Column:
    """True when the body is a JSON object without a top-level ``code`` field."""
    keys = top_level_keys(body)
    return F.coalesce(keys.isNotNull() & ~F.array_contains(keys, "code"), F.lit(False))


def error_responses(responses: DataFrame) -> DataFrame:
    """Responses that are API error bodies, with their ``code`` and ``message`` as text."""
    errors = responses.where(is_error_body("body"))
    parsed = F.from_json("body", schemas.ERROR_BODY).alias("e")
    return errors.select("contactId", "startDate", "endDate", "fetched_at", parsed).select(
        "contactId", "startDate", "endDate", "fetched_at", "e.code", "e.message")


def latest_usable_responses(responses: DataFrame) -> DataFrame:
    """Per request, the usable response with the greatest ``fetched_at``.

    Ties on ``fetched_at`` go to the greatest body in code-point order.  A
    malformed body fails the job, whether or not it is the latest.  One
    aggregation with partial aggregation: each task keeps only its best
    candidate per request before the shuffle.
    """
    well_formed = parse_body("body", schemas.ERROR_BODY).isNotNull()
    usable = responses.where(well_formed).where(is_usable_body("body"))
    best = usable.groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("fetched_at", "body")).alias("best"))
    return best.select(*REQUEST_KEY, F.col("best.fetched_at").alias("fetched_at"),
                       F.col("best.body").alias("body"))

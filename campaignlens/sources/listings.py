"""Scans of the saved contact and campaign list pages.

A page row holds the total the API reported and one page of elements.  The
listing is not a snapshot: an element at a page boundary can be listed again
on the next page, so every scan keeps bag semantics and never deduplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions import classify_mailing, utc_month

SENT = "sent"

CAMPAIGN_FIELDS = ("id", "name", "sentDate", "subject", "testSent", "type", "status")


def _zip_fields(array_col: str, fields) -> Column:
    """The array of elements restricted to ``fields``.

    Extracting each field as an array (``campaigns.id``) lets the Parquet scan
    read only those nested columns; exploding whole elements would read every
    field, including the long ``htmlContent`` of campaigns.
    """
    return F.arrays_zip(*[F.col(f"{array_col}.{f}").alias(f) for f in fields])


def contact_elements(contact_pages: DataFrame, *fields: str) -> DataFrame:
    """One row per listed contact: ``page_offset``, ``pos``, ``contactId`` and the given fields.

    ``pos`` is the element's index in its page.
    """
    names = tuple(dict.fromkeys(("id",) + fields))
    exploded = contact_pages.select("page_offset",
                                    F.posexplode(_zip_fields("contacts", names)).alias("pos", "c"))
    return exploded.select(
        "page_offset", "pos",
        F.col("c.id").alias("contactId"),
        *[F.col(f"c.{f}").alias(f) for f in fields],
    )


def contact_ids(contact_pages: DataFrame) -> DataFrame:
    """The ids of the listed contacts, one row per listing; nothing else leaves the scan."""
    return contact_pages.select(F.explode("contacts.id").alias("contactId"))


def campaign_elements(campaign_pages: DataFrame, *fields: str,
                      with_position: bool = False) -> DataFrame:
    """One row per listed campaign element with ``page_offset`` and the given fields.

    With ``with_position`` the element's index in its page array is kept as ``pos``.
    """
    zipped = _zip_fields("campaigns", fields)
    if with_position:
        exploded = campaign_pages.select("page_offset", F.posexplode(zipped).alias("pos", "c"))
        head = ["page_offset", "pos"]
    else:
        exploded = campaign_pages.select("page_offset", F.explode(zipped).alias("c"))
        head = ["page_offset"]
    return exploded.select(*head, *[F.col(f"c.{f}").alias(f) for f in fields])


def is_sent(status: Column | str = "status") -> Column:
    """Status exactly ``sent``: case and blanks matter."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col == F.lit(SENT), F.lit(False))


def sent_campaign_elements(campaign_pages: DataFrame, *fields: str) -> DataFrame:
    """Elements with status exactly ``sent``, one row per listing."""
    cols = tuple(dict.fromkeys(("status",) + fields))
    return (campaign_elements(campaign_pages, *cols)
            .where(is_sent("status"))
            .select("page_offset", *fields))


def sent_campaigns(campaign_pages: DataFrame) -> DataFrame:
    """The seven exported fields of every sent element (the ``campaigns`` table rows)."""
    return sent_campaign_elements(campaign_pages, *CAMPAIGN_FIELDS).drop("page_offset")


def campaign_buckets(campaigns: DataFrame) -> DataFrame:
    """Per campaign row: ``id``, ``month`` (UTC send month) and ``type_mailing``.

    Both depend only on the campaign, so they are derived on the campaign side,
    before any join with the much larger events table.
    """
    return campaigns.select(
        "id",
        utc_month("sentDate").alias("month"),
        classify_mailing("subject").alias("type_mailing"),
    )

"""Entry points of every job: functions of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet
(``campaign_events``, ``campaign_pages``, ``contact_pages``,
``stat_responses``, ``problem_responses``, ``fetch_periods``).  Each entry point reads what its job
needs with the declared schemas and returns the job's result DataFrame.  Jobs
that write tables write them under a fresh folder of the shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlens import schemas
from campaignlens.operators import flatten
from campaignlens.plans import (
    approx,
    audiences,
    contacts,
    deliverability,
    engagement,
    export,
    ingest,
    links,
    models,
    quality,
    refresh,
    reports,
    timing,
)
from campaignlens.session import new_run_dir
from campaignlens.sources import listings, responses, sinks
from campaignlens.sources.tables import read_campaigns, read_events, read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign_events")


def _campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent campaign rows with the fields the reports read (id, sentDate, subject)."""
    pages = read_table(spark, tables_dir, "campaign_pages")
    return listings.sent_campaign_elements(pages, "id", "sentDate", "subject").drop(
        "page_offset")


def monthly_opens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rows per contact and UTC send month with the two threshold flags, sorted."""
    return reports.monthly_opens(_events(spark, tables_dir), _campaigns(spark, tables_dir))


def active_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contact, send months with at least one and at least five opens."""
    return reports.active_months(_events(spark, tables_dir), _campaigns(spark, tables_dir))


def loyal_readers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailing type: openers, openers of every month, and 5-times openers of every month."""
    return reports.loyal_readers(_events(spark, tables_dir), _campaigns(spark, tables_dir))


def delivered_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailing type, exact distinct contacts with a delivery of a campaign sent in range."""
    return reports.delivered_reach(_events(spark, tables_dir), _campaigns(spark, tables_dir))


def monthly_opens_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rows per contact, UTC send month and mailing type, with both flags."""
    return reports.monthly_opens_by_type(_events(spark, tables_dir),
                                         _campaigns(spark, tables_dir))


def monthly_reach_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct receiving contacts and distinct campaigns per UTC send month and type."""
    return reports.monthly_reach_by_type(_events(spark, tables_dir),
                                         _campaigns(spark, tables_dir))


def campaign_send_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sent campaign row: id, sentDate, UTC send month and mailing type."""
    return reports.campaign_send_months(_campaigns(spark, tables_dir))


def campaign_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent campaigns per UTC send month and mailing type: distinct ids and listings."""
    return reports.campaign_calendar(_campaigns(spark, tables_dir))


def mailing_type_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many openers in range read only ACTU, only VILLE, or both mailing types."""
    return reports.mailing_type_overlap(_events(spark, tables_dir),
                                        _campaigns(spark, tables_dir))


def orphan_event_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign ids of the events table that match no sent campaign."""
    elements = listings.campaign_elements(read_table(spark, tables_dir, "campaign_pages"),
                                          "id", "status")
    return reports.orphan_event_campaigns(_events(spark, tables_dir), elements)


# Export and ingest ----------------------------------------------------------

def _pages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def scan_contact_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the listed contacts, one row per listing; no personal field leaves the scan."""
    return ingest.scan_contact_ids(_pages(spark, tables_dir, "contact_pages"))


def scan_sent_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sent element with all its fields and the offset of its page."""
    return ingest.scan_sent_campaigns(_pages(spark, tables_dir, "campaign_pages"))


def plan_stat_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed contact with every fetch period: L listings times P periods rows."""
    return ingest.plan_stat_requests(_pages(spark, tables_dir, "contact_pages"),
                                     read_table(spark, tables_dir, "fetch_periods"))


def missing_stat_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests (distinct listed contact and period) without a usable saved response."""
    return ingest.missing_stat_requests(_pages(spark, tables_dir, "contact_pages"),
                                        read_table(spark, tables_dir, "fetch_periods"),
                                        read_table(spark, tables_dir, "stat_responses"))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stat_responses")


def decode_stat_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded responses, staged as Parquet in the work folder and read back.

    Staging the decoded rows (never the raw bodies, which hold IP addresses)
    lets later checks and writes reuse them without parsing again.
    """
    run = new_run_dir(spark, "decode_stat_responses")
    return sinks.stage(ingest.decode_stat_responses(_responses(spark, tables_dir)),
                       f"{run}/decoded")


def error_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that are API error bodies, with their ``code`` and ``message`` as text."""
    return responses.error_responses(_responses(spark, tables_dir))


def flatten_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered item of every response: contact, campaign and time verbatim."""
    return ingest.flatten_deliveries(_responses(spark, tables_dir))


def flatten_opens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per opened item of every response, count verbatim and without the IP."""
    return ingest.flatten_opens(_responses(spark, tables_dir))


def flatten_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per clicked link of every response; entries without links give none."""
    return ingest.flatten_clicks(_responses(spark, tables_dir))


def events_by_period_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct contacts per requested period and event type."""
    return ingest.events_by_period_type(_responses(spark, tables_dir))


def events_outside_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose UTC date lies outside the period their request asked for."""
    return ingest.events_outside_period(_responses(spark, tables_dir))


def required_null_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per required column of the events and campaigns an export would write."""
    return export.required_null_report(_responses(spark, tables_dir),
                                       _pages(spark, tables_dir, "campaign_pages"))


def normalize_stored_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the legacy null markers of a stored events table by real nulls."""
    return flatten.normalize_stored_events(_events(spark, tables_dir))


def export_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the events table into a fresh folder and read back what was written."""
    run = new_run_dir(spark, "export_events")
    result = export.export_events(_responses(spark, tables_dir), f"{run}/events",
                                  f"{run}/_staging/events")
    if not result.written:
        return spark.createDataFrame([], schemas.EVENTS)
    return read_events(spark, f"{run}/events")


def export_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the campaigns table; no sent campaign keeps the old table."""
    run = new_run_dir(spark, "export_campaigns")
    result = export.export_campaigns(_pages(spark, tables_dir, "campaign_pages"),
                                     f"{run}/campaigns", f"{run}/_staging/campaigns")
    if not result.written:
        return spark.createDataFrame([], schemas.CAMPAIGNS)
    return read_campaigns(spark, f"{run}/campaigns")


def export_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh ``events`` and then ``campaigns``; one summary row per table."""
    run = new_run_dir(spark, "export_refresh")
    return export.export_refresh(spark, _responses(spark, tables_dir),
                                 _pages(spark, tables_dir, "campaign_pages"),
                                 f"{run}/events", f"{run}/campaigns", f"{run}/_staging")


def fresh_monthly_opens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export both tables, then compute monthly opens on what was written."""
    run = new_run_dir(spark, "fresh_monthly_opens")
    export.export_refresh(spark, _responses(spark, tables_dir),
                          _pages(spark, tables_dir, "campaign_pages"),
                          f"{run}/events", f"{run}/campaigns", f"{run}/_staging")
    events = read_events(spark, f"{run}/events") if sinks.path_exists(
        spark, f"{run}/events") else spark.createDataFrame([], schemas.EVENTS)
    campaigns = read_campaigns(spark, f"{run}/campaigns") if sinks.path_exists(
        spark, f"{run}/campaigns") else spark.createDataFrame([], schemas.CAMPAIGNS)
    return reports.monthly_opens(events, campaigns)


def report_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each report to ``target_dir/<name>`` (replacing it); one row per report."""
    run = new_run_dir(spark, "report_refresh")
    return refresh.report_refresh(spark, _events(spark, tables_dir),
                                  _campaigns(spark, tables_dir), f"{run}/reports")


def merge_latest_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the request-keyed events table with the latest usable response per request."""
    run = new_run_dir(spark, "merge_latest_responses")
    export.merge_latest_responses(spark, _responses(spark, tables_dir), f"{run}/events",
                                  f"{run}/_staging")
    return export.read_request_events(spark, f"{run}/events")


def merge_latest_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the campaigns table by id; ids absent from the pages keep their rows."""
    run = new_run_dir(spark, "merge_latest_campaigns")
    export.merge_latest_campaigns(spark, _pages(spark, tables_dir, "campaign_pages"),
                                  f"{run}/campaigns", f"{run}/_staging")
    return read_campaigns(spark, f"{run}/campaigns")


# Analytics ------------------------------------------------------------------

def campaign_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sent campaign with events: reach, openers, clickers, rows and unique rates."""
    return engagement.campaign_engagement(_events(spark, tables_dir),
                                          _campaigns(spark, tables_dir))


def link_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rows, summed click counts and distinct clickers per campaign and exact link."""
    return engagement.link_clicks(_events(spark, tables_dir))


def top_links_per_campaign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` links of each campaign with the most distinct clickers; ties by link text."""
    return engagement.top_links_per_campaign(_events(spark, tables_dir))


def click_hosts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rows, distinct clickers and campaigns per destination host (ASCII-lower-cased)."""
    return engagement.click_hosts(_events(spark, tables_dir))


def frequent_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links holding at least ``min_share`` of all valid click rows, with their row count."""
    return engagement.frequent_links(_events(spark, tables_dir))


def contact_activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, opens, clicks and distinct campaigns per contact."""
    return contacts.contact_activity_summary(_events(spark, tables_dir))


def inactive_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts with deliveries of at least ``min_delivered`` campaigns and no open or click."""
    return contacts.inactive_contacts(_events(spark, tables_dir))


def unreached_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed contacts without any delivery, with their e-mail blacklist flag."""
    return contacts.unreached_contacts(_pages(spark, tables_dir, "contact_pages"),
                                       _events(spark, tables_dir))


def unlisted_active_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts with events who appear on no saved contact page."""
    return contacts.unlisted_active_contacts(_pages(spark, tables_dir, "contact_pages"),
                                             _events(spark, tables_dir))


def clicks_without_open_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact and campaign pairs with click rows but no open row."""
    return contacts.clicks_without_open(_events(spark, tables_dir))


def opens_without_delivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact and campaign pairs with open rows but no delivery row."""
    return contacts.opens_without_delivery(_events(spark, tables_dir))


def heavy_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts holding at least ``min_share`` of all event rows (seed inboxes, scanners)."""
    return contacts.heavy_contacts(_events(spark, tables_dir))


def blacklisted_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries to contacts flagged e-mail blacklisted on at least one listing."""
    return contacts.blacklisted_deliveries(_pages(spark, tables_dir, "contact_pages"),
                                           _events(spark, tables_dir))


def opens_per_contact_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of contacts per number of open rows (0 included)."""
    return contacts.opens_per_contact_histogram(_events(spark, tables_dir))


def city_mailings_without_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-personalised campaigns delivered to listed contacts who have no city."""
    return contacts.city_mailings_without_city(_events(spark, tables_dir),
                                               _pages(spark, tables_dir, "campaign_pages"),
                                               _pages(spark, tables_dir, "contact_pages"))


def duplicate_event_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event rows occurring at least twice (nulls equal), with their copies."""
    return quality.duplicate_event_rows(_events(spark, tables_dir))


def unparsable_event_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rows with invalid times into the work folder, then report on them."""
    run = new_run_dir(spark, "unparsable_event_times")
    quality.quarantine_invalid_times(_events(spark, tables_dir), f"{run}/quarantine")
    return quality.unparsable_event_times(read_events(spark, f"{run}/quarantine"))


def repeated_contact_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts listed more than once, with the first and last page offset holding them."""
    return quality.repeated_contact_listings(_pages(spark, tables_dir, "contact_pages"))


def repeated_campaign_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns listed more than once: listings, sent listings and distinct versions."""
    return quality.repeated_campaign_listings(_pages(spark, tables_dir, "campaign_pages"))


def listing_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, elements, distinct ids and reported totals of both listings."""
    return quality.listing_consistency(_pages(spark, tables_dir, "contact_pages"),
                                       _pages(spark, tables_dir, "campaign_pages"))


def subject_markers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personalisation markers in subjects of sent campaigns: campaigns and listings."""
    return quality.subject_markers(_pages(spark, tables_dir, "campaign_pages"))


def first_open_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sent campaign with an open: openers and the exact lower median delay."""
    return timing.first_open_delay(_events(spark, tables_dir), _campaigns(spark, tables_dir))


def approx_open_delay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sent campaign: exact openers, approximate p50 and p90 delays (mergeable sketch)."""
    return timing.approx_open_delay_quantiles(_events(spark, tables_dir),
                                              _campaigns(spark, tables_dir))


def open_hour_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rows and distinct opening contacts per UTC hour of day."""
    return timing.open_hour_profile(_events(spark, tables_dir))


def best_open_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contact, the UTC hour with most opens (smallest hour on ties)."""
    return timing.best_open_hour(_events(spark, tables_dir))


def rolling_active_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of the span, distinct contacts who opened in it or the months before it."""
    return timing.rolling_active_contacts(spark, _events(spark, tables_dir))


def longest_open_streak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contact, the longest run of consecutive send months with an open, and its start."""
    return timing.longest_open_streak(_events(spark, tables_dir), _campaigns(spark, tables_dir))


def first_open_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openers by month of first open, active in each later UTC month."""
    return timing.first_open_cohorts(_events(spark, tables_dir))


def reactivated_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts with open gaps of at least ``gap_days``: how many, and the longest in days."""
    return timing.reactivated_contacts(_events(spark, tables_dir))


def approx_delivered_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct receiving contacts per mailing type, campaigns sent in range."""
    return approx.approx_delivered_reach(_events(spark, tables_dir),
                                         _campaigns(spark, tables_dir))


def approx_campaign_openers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct openers per campaign with an open row."""
    return approx.approx_campaign_openers(_events(spark, tables_dir))


def open_propensity_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the earliest sends, score every delivery; ``split`` tells train from test."""
    return models.open_propensity_model(_events(spark, tables_dir), _campaigns(spark, tables_dir))


def engagement_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts clustered into ``k`` engagement segments, numbered by rising open rate."""
    return models.engagement_segments(_events(spark, tables_dir))


def send_hour_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rate by the UTC hour of the send and mailing type, for choosing send times."""
    return engagement.send_hour_response(_events(spark, tables_dir), _campaigns(spark, tables_dir))


def contact_last_open_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contact with a valid open: last open UTC date, open rows, days since last open."""
    return timing.contact_last_open(_events(spark, tables_dir))


def export_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch period: requests, and how many are done, failed only, or missing."""
    return ingest.export_progress(_pages(spark, tables_dir, "contact_pages"),
                                  read_table(spark, tables_dir, "fetch_periods"),
                                  _responses(spark, tables_dir))


def campaign_version_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign ids listed more than once whose copies disagree on a field that matters."""
    return quality.campaign_version_conflicts(_pages(spark, tables_dir, "campaign_pages"))


def open_speed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each sent campaign is read: openers within an hour, a day and a week."""
    return timing.open_speed(_events(spark, tables_dir), _campaigns(spark, tables_dir))


def audience_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of campaigns that share at least 20 openers, with both audiences' sizes."""
    return audiences.audience_overlap(_events(spark, tables_dir))


def audience_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of campaigns linked by at least 20 shared openers."""
    return audiences.audience_components(_events(spark, tables_dir))


def send_pressure_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of opened deliveries by the number of campaigns received in the week before."""
    return timing.send_pressure_response(_events(spark, tables_dir))


def export_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts that a fresh export would lose or gain, per campaign and event type."""
    return export.export_changes(_events(spark, tables_dir),
                                 export.export_event_rows(_responses(spark, tables_dir)),
                                 f"{new_run_dir(spark, 'export_changes')}/lost")


def placed_link_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link placed in a sent newsletter: position, placements and clicks, also none."""
    return links.placed_link_clicks(_pages(spark, tables_dir, "campaign_pages"), _events(spark, tables_dir))


def campaign_deliverability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounces, complaints and unsubscriptions per sent campaign, as contacts and rates."""
    return deliverability.campaign_deliverability(
        _campaigns(spark, tables_dir), _events(spark, tables_dir),
        _pages(spark, tables_dir, "problem_responses"))


def suppression_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the list of contacts that must not be mailed, with the reasons, and read it back."""
    run = new_run_dir(spark, "suppression_list")
    pages, problems = (_pages(spark, tables_dir, t) for t in ("contact_pages", "problem_responses"))
    done = deliverability.write_suppression_list(pages, problems, f"{run}/list", f"{run}/staging")
    found = deliverability.suppression_list(pages, problems)
    return spark.read.schema(found.schema).parquet(f"{run}/list") if done.written else found


def city_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: contacts, and how many received and opened city-personalised mailings."""
    return contacts.city_engagement(_events(spark, tables_dir), _pages(spark, tables_dir, "campaign_pages"),
                                    _pages(spark, tables_dir, "contact_pages"))

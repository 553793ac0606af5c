"""Timing analytics: open delays, open hours, streaks, cohorts and reactivations.

Open times are event-time text; only texts that are valid ISO-8601 count,
read as UTC instants (see :mod:`campaignlens.functions.times`).  Every
per-contact or per-campaign computation first reduces rows with partial
aggregation (first open per contact and campaign, distinct months, one row
per time bucket), and windows only ever run over such reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.functions import epoch_micros, epoch_nanos, is_iso_time, utc_date, utc_hour, utc_month
from campaignlens.operators.gaps import long_gaps
from campaignlens.operators.quantiles import kth_smallest
from campaignlens.plans import oracle
from campaignlens.plans.reports import DEFAULT_START, EXPORT_END, event_campaign_pairs

NANOS = 1_000_000_000
DAY_NANOS = 86_400 * NANOS
DAY_MICROS = 86_400_000_000


def valid_opens(events: DataFrame) -> DataFrame:
    """Open rows whose time is valid ISO-8601."""
    return events.where((F.col("type") == F.lit("opened")) & is_iso_time("time"))


def _floor_div(col, divisor: int):
    return F.expr(f"({col} - pmod({col}, {divisor})) div {divisor}")


def open_delays(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per sent campaign and opener: delay from send to first open, whole seconds (floor)."""
    sends = (campaigns.select("id", epoch_nanos("sentDate").alias("send_ns"))
             .where(F.col("send_ns").isNotNull())
             .groupBy("id").agg(F.min("send_ns").alias("send_ns"))
             .withColumnRenamed("id", "campaignId"))
    first = valid_opens(events).groupBy("campaignId", "contactId").agg(
        F.min(epoch_nanos("time")).alias("open_ns"))
    joined = first.join(sends, "campaignId").withColumn(
        "diff", F.col("open_ns") - F.col("send_ns"))
    return joined.select("campaignId", "contactId",
                         _floor_div("diff", NANOS).alias("delay"))


def first_open_delay(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per sent campaign with an open: openers and the exact lower median delay.

    The per-opener delays are checkpointed to the shared checkpoint folder
    once, since the counts and both refinement steps of the median read them.
    """
    delays = open_delays(events, campaigns).checkpoint()
    counts = delays.groupBy("campaignId").agg(F.count(F.lit(1)).alias("openers"))
    ranks = counts.select("campaignId", ((F.col("openers") + 1) / 2).cast("long").alias("k"))
    median = kth_smallest(delays, ["campaignId"], "delay", ranks).withColumnRenamed(
        "delay", "median_delay_seconds")
    return counts.join(median, "campaignId").select(
        "campaignId", "openers", F.col("median_delay_seconds").cast("long"))


def approx_open_delay_quantiles(events: DataFrame, campaigns: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Per sent campaign: exact openers, approximate p50 and p90 delays (mergeable sketch)."""
    delays = open_delays(events, campaigns)
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return delays.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("openers"), q.alias("q")).select(
        "campaignId", "openers", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"))


def open_hour_profile(events: DataFrame) -> DataFrame:
    """Open rows and distinct opening contacts per UTC hour of day."""
    return valid_opens(events).withColumn("hour", utc_hour("time")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("opens"),
        F.count_distinct("contactId").alias("contacts"),
    )


def best_open_hour(events: DataFrame) -> DataFrame:
    """Per contact, the UTC hour with most opens (smallest hour on ties)."""
    per_hour = valid_opens(events).groupBy("contactId", utc_hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    best = per_hour.groupBy("contactId").agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("b"),
        F.sum("n").cast("long").alias("opens"))
    return best.select("contactId", (-F.col("b.neg_hour")).cast("int").alias("best_hour"),
                       F.col("b.n").alias("opens_at_best"), "opens")


def _month_index(month_col):
    return F.year(month_col) * 12 + F.month(month_col) - 1


def rolling_active_contacts(spark: SparkSession, events: DataFrame,
                            first_month: str = "2022-01-01", last_month: str = "2023-03-01",
                            window_months: int = 3) -> DataFrame:
    """Per month of the span, distinct contacts who opened in it or the months before it."""
    first = F.to_date(F.lit(first_month))
    last = F.to_date(F.lit(last_month))
    months = (valid_opens(events)
              .select("contactId", utc_month("time").alias("month"))
              .where((F.col("month") >= F.add_months(first, -(window_months - 1)))
                     & (F.col("month") <= last))
              .distinct())
    spread = months.select(
        "contactId",
        F.explode(F.sequence(F.lit(0), F.lit(window_months - 1))).alias("k"), "month",
    ).select("contactId", F.add_months("month", F.col("k")).alias("month"))
    active = (spread.where((F.col("month") >= first) & (F.col("month") <= last))
              .groupBy("month").agg(F.count_distinct("contactId").alias("active_contacts")))
    calendar = spark.range(1).select(F.explode(F.sequence(
        first, last, F.expr("interval 1 month"))).alias("month"))
    return calendar.join(active, "month", "left").select(
        "month", F.coalesce("active_contacts", F.lit(0)).alias("active_contacts"))


def longest_open_streak(events: DataFrame, campaigns: DataFrame, start: str = DEFAULT_START,
                        end: str = EXPORT_END) -> DataFrame:
    """Per contact, the longest run of consecutive send months with an open, and its start."""
    months = (event_campaign_pairs(events, campaigns, "opened", start, end)
              .where(F.col("month").isNotNull())
              .select("contactId", "month").distinct()
              .withColumn("idx", _month_index(F.col("month"))))
    order = Window.partitionBy("contactId").orderBy("idx")
    runs = months.withColumn("run", F.col("idx") - F.row_number().over(order)).groupBy(
        "contactId", "run").agg(F.count(F.lit(1)).alias("len"), F.min("idx").alias("start"),
                                F.min("month").alias("start_month"))
    best = runs.groupBy("contactId").agg(F.max(F.struct(
        F.col("len"), (-F.col("start")).alias("neg_start"), F.col("start_month"))).alias("b"))
    return best.select("contactId", F.col("b.len").cast("int").alias("longest_streak"),
                       F.col("b.start_month").alias("streak_start"))


def first_open_cohorts(events: DataFrame) -> DataFrame:
    """Openers by month of first open, active in each later UTC month."""
    months = (valid_opens(events).select("contactId", utc_month("time").alias("month"))
              .distinct())
    cohorts = months.groupBy("contactId").agg(F.min("month").alias("cohort"))
    return months.join(cohorts, "contactId").groupBy(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_after"),
    ).agg(F.count(F.lit(1)).alias("contacts"))


def reactivated_contacts(events: DataFrame, gap_days: int = 90) -> DataFrame:
    """Contacts with open gaps of at least ``gap_days``: how many, and the longest in days."""
    instants = valid_opens(events).select("contactId", epoch_nanos("time").alias("t"))
    gaps = long_gaps(instants, ["contactId"], "t", gap_days * DAY_NANOS)
    return gaps.groupBy("contactId").agg(
        F.count(F.lit(1)).alias("reactivations"),
        F.max("gap").alias("max_gap"),
    ).select("contactId", "reactivations",
             _floor_div("max_gap", DAY_NANOS).alias("longest_gap_days"))


_OPENS = (
    f"SELECT contactId, campaignId, time, {oracle.utc_timestamp('time')} AS ts "
    "FROM campaign_events WHERE type = 'opened'"
)
_VALID_OPENS = f"SELECT * FROM ({_OPENS}) o WHERE ts IS NOT NULL"

_DELAYS = f"""
SELECT f.campaignId, f.contactId,
       CAST(floor(epoch_us(f.first_ts) / 1000000.0 - epoch_us(s.send_ts) / 1000000.0) AS BIGINT) AS delay
FROM (SELECT campaignId, contactId, min(ts) AS first_ts FROM ({_VALID_OPENS}) o
      GROUP BY campaignId, contactId) f
JOIN (SELECT id, min({oracle.utc_timestamp('sentDate')}) AS send_ts
      FROM ({oracle.SENT_CAMPAIGNS}) c WHERE {oracle.utc_timestamp('sentDate')} IS NOT NULL
      GROUP BY id) s ON f.campaignId = s.id
"""

def send_pressure_response(events: DataFrame, days: int = 7) -> DataFrame:
    """Share of opened deliveries by the number of campaigns received in the ``days`` before.

    A delivery is a contact and campaign, at the earliest valid time.  Others of the
    contact count when they came earlier, by ``days`` at most; those of the same
    instant don't.  Every contact's history is cut into spans of ``days``, and each
    delivery is also shown to the next span, so a window sees two spans of sends
    however long the contact has been mailed.
    """
    span = days * DAY_MICROS
    when = F.when(F.col("type") == F.lit("delivered"), epoch_micros("time"))
    deliveries = (events.where(F.col("type").isin("delivered", "opened")).groupBy("contactId", "campaignId")
                  .agg(F.min(when).alias("at"), F.max(F.col("type") == F.lit("opened")).alias("opened"))
                  .where(F.col("at").isNotNull()))
    shown = deliveries.select("contactId", "at", "opened", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    history = (Window.partitionBy("contactId", F.expr(f"(at - pmod(at, {span})) div {span} + later"))
               .orderBy("at").rangeBetween(-span, -1))
    return (shown.withColumn("recent", F.count("*").over(history)).where("later = 0")
            .groupBy("recent").agg(F.count("*").alias("deliveries"), F.count_if("opened").alias("opened"))
            .withColumn("open_rate", (F.col("opened") / F.col("deliveries")).cast("double")))


FIRST_OPEN_DELAY_SQL = f"""
WITH d AS ({_DELAYS}),
r AS (SELECT *, row_number() OVER (PARTITION BY campaignId ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY campaignId) AS n FROM d)
SELECT campaignId, CAST(n AS BIGINT) AS openers, delay AS median_delay_seconds
FROM r WHERE rn = (n + 1) // 2
"""

OPEN_HOUR_PROFILE_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS opens,
       CAST(count(DISTINCT contactId) AS BIGINT) AS contacts
FROM ({_VALID_OPENS}) o GROUP BY 1
"""

BEST_OPEN_HOUR_SQL = f"""
WITH h AS (SELECT contactId, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n
           FROM ({_VALID_OPENS}) o GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY contactId ORDER BY n DESC, hour) AS rn,
             sum(n) OVER (PARTITION BY contactId) AS total FROM h)
SELECT contactId, hour AS best_hour, CAST(n AS BIGINT) AS opens_at_best,
       CAST(total AS BIGINT) AS opens FROM r WHERE rn = 1
"""

ROLLING_ACTIVE_CONTACTS_SQL = f"""
WITH m AS (SELECT DISTINCT contactId, CAST(date_trunc('month', ts) AS DATE) AS month
           FROM ({_VALID_OPENS}) o),
cal AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2023-03-01', INTERVAL 1 MONTH))
               AS DATE) AS month)
SELECT cal.month, CAST(count(DISTINCT m.contactId) AS BIGINT) AS active_contacts
FROM cal LEFT JOIN m ON m.month <= cal.month AND m.month >= cal.month - INTERVAL 2 MONTH
GROUP BY cal.month
"""

FIRST_OPEN_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT contactId, CAST(date_trunc('month', ts) AS DATE) AS month
           FROM ({_VALID_OPENS}) o),
c AS (SELECT contactId, min(month) AS cohort FROM m GROUP BY contactId)
SELECT c.cohort, CAST(datediff('month', c.cohort, m.month) AS INTEGER) AS months_after,
       CAST(count(*) AS BIGINT) AS contacts
FROM m JOIN c USING (contactId) GROUP BY 1, 2
"""

REACTIVATED_CONTACTS_SQL = f"""
WITH t AS (SELECT contactId, epoch_us(ts) AS us FROM ({_VALID_OPENS}) o),
g AS (SELECT contactId, us - lag(us) OVER (PARTITION BY contactId ORDER BY us) AS gap FROM t)
SELECT contactId, CAST(count(*) AS BIGINT) AS reactivations,
       CAST(floor(max(gap) / 86400000000.0) AS BIGINT) AS longest_gap_days
FROM g WHERE gap >= 90 * 86400000000 GROUP BY contactId
"""

LONGEST_OPEN_STREAK_SQL = f"""
WITH p AS (SELECT DISTINCT e.contactId, {oracle.utc_month('s.sentDate')} AS month
           FROM campaign_events e JOIN ({oracle.SENT_CAMPAIGNS}) s ON e.campaignId = s.id
           WHERE e.type = 'opened' AND s.sentDate BETWEEN '2022-01-01' AND '2023-03-12'),
i AS (SELECT contactId, month, year(month) * 12 + month(month) - 1 AS idx FROM p
      WHERE month IS NOT NULL),
r AS (SELECT *, idx - row_number() OVER (PARTITION BY contactId ORDER BY idx) AS run FROM i),
runs AS (SELECT contactId, run, count(*) AS len, min(month) AS start FROM r GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY contactId ORDER BY len DESC, start) AS rn FROM runs)
SELECT contactId, CAST(len AS INTEGER) AS longest_streak, start AS streak_start FROM b WHERE rn = 1
"""


def contact_last_open(events: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per contact with a valid open: last open UTC date, open rows, days since last open.

    ``as_of`` (a ``YYYY-MM-DD`` date) defaults to the latest UTC date of any
    valid event time in the table, read with one scalar aggregate.  Contacts
    whose last open is long ago are the ones to re-engage or to stop mailing.
    """
    if as_of is None:
        latest = (events.where(is_iso_time("time"))
                  .agg(F.max(utc_date("time")).alias("d")).first()["d"])
        as_of = latest.isoformat() if latest is not None else "1970-01-01"
    per = valid_opens(events).groupBy("contactId").agg(
        F.max(utc_date("time")).alias("last_open"),
        F.count(F.lit(1)).alias("opens"))
    return per.withColumn(
        "days_since_last_open", F.datediff(F.to_date(F.lit(as_of)), "last_open").cast("long"))


CONTACT_LAST_OPEN_SQL = f"""
WITH latest AS (SELECT max({oracle.utc_date('time')}) AS d FROM campaign_events)
SELECT contactId, max(CAST(ts AS DATE)) AS last_open, CAST(count(*) AS BIGINT) AS opens,
       CAST(datediff('day', max(CAST(ts AS DATE)), (SELECT d FROM latest)) AS BIGINT)
           AS days_since_last_open
FROM ({_VALID_OPENS}) o GROUP BY contactId
"""


OPEN_SPEED_WINDOWS = {"within_1h": 3_600, "within_1d": 86_400, "within_7d": 604_800}


def open_speed(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How fast each sent campaign is read: openers, and those who first opened soon after.

    ``within_1h``, ``within_1d`` and ``within_7d`` count openers whose first
    open came less than an hour, a day or a week after the send (opens
    stamped before the send count as fast).  Delays are those of
    :func:`open_delays`.
    """
    delays = open_delays(events, campaigns)
    return delays.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("openers"),
        *[F.count_if(F.col("delay") < seconds).alias(name)
          for name, seconds in OPEN_SPEED_WINDOWS.items()])


OPEN_SPEED_SQL = f"""
WITH d AS ({_DELAYS})
SELECT campaignId, CAST(count(*) AS BIGINT) AS openers,
       CAST(count(*) FILTER (WHERE delay < 3600) AS BIGINT) AS within_1h,
       CAST(count(*) FILTER (WHERE delay < 86400) AS BIGINT) AS within_1d,
       CAST(count(*) FILTER (WHERE delay < 604800) AS BIGINT) AS within_7d
FROM d GROUP BY campaignId
"""

SEND_PRESSURE_RESPONSE_SQL = f"""
WITH d AS (SELECT contactId, campaignId, min(epoch_us({oracle.utc_timestamp('time')})) AS sent
           FROM campaign_events WHERE type = 'delivered' GROUP BY ALL HAVING sent IS NOT NULL),
o AS (SELECT DISTINCT contactId, campaignId, true AS opened FROM campaign_events WHERE type = 'opened'),
r AS (SELECT contactId, campaignId, count(*) OVER (PARTITION BY contactId ORDER BY sent
        RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS recent FROM d)
SELECT recent, count(*) AS deliveries, count(opened) AS opened,
       count(opened) / count(*)::DOUBLE AS open_rate
FROM r LEFT JOIN o USING (contactId, campaignId) GROUP BY recent
"""

"""Queries over alerts and the on-call engineers who are paged for them."""

from __future__ import annotations

from operator import itemgetter

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.models.alert_source import AlertSourceModel
from tallymill.operators import paging
from tallymill.operators.keyed import filter_equal
from tallymill.plans import sql_fragments as sql
from tallymill.sources.feeds import feed
from tallymill.sources.tables import load_table
from tallymill.streaming.paging import AlertSessionizer, Notifier, ServicePager
from tallymill.workspace import create_scratch_folder

ROSTER_EMAIL_LOOKUP = itemgetter("email")

_INJECTED_FAILURE_MESSAGE = "recovery drill: the lookup service is down"


def pager_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notification per incoming alert to an engineer assigned from the roster."""
    notifier = Notifier(spark, create_scratch_folder(spark, "notifications"))
    notifier.staff(
        load_table(spark, data_dir, "pager_roster"),
        load_table(spark, data_dir, "pager_contacts"),
    )
    notifications = notifier.catch_up(feed(load_table(spark, data_dir, "pager_events")))
    notifier.report_failures()
    return notifications


NOTIFICATIONS_SQL = f"""
WITH {sql.ASSIGNED_EVENTS}
SELECT * EXCLUDE (slot), 'notification sent to ' || email AS message FROM assigned
"""


def pager_seeded_assignment(
    spark: SparkSession,
    data_dir: str,
    seed: int = paging.DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Assign each alert an engineer and email deterministically, so other systems can reproduce it.

    With `strict`, the query fails if an on-call engineer has no contact.
    """
    events = load_table(spark, data_dir, "pager_events").select("event_id").distinct()
    return paging.assign_roster(events, _on_call(spark, data_dir, strict), seed)


ASSIGNMENT_SQL = (
    f"WITH {sql.ASSIGNED_EVENTS} SELECT event_id, slot, engineer, email FROM assigned"
)


def pager_application_pages(
    spark: SparkSession, data_dir: str, application: str = "till-gateway"
) -> DataFrame:
    """Build the page text for each alert from the given application."""
    events = filter_equal(
        load_table(spark, data_dir, "pager_events"), "application", application
    )
    assigned = paging.assign_roster(events.distinct(), _on_call(spark, data_dir))
    return paging.with_page_text(assigned).select("event_id", "email", "page_text")


PAGE_TEXTS_SQL = f"""
WITH {sql.ASSIGNED_EVENTS}
SELECT event_id, email,
       'email:' || coalesce(email, 'null') || ' event: PagerEvent(' || application
           || ',' || coalesce(description, 'null')
           || ',' || coalesce(strftime(raised_at, '%Y-%m-%d %H:%M:%S'), 'null') || ')' AS page_text
FROM assigned
WHERE application = 'till-gateway'
"""


def pager_concurrent_lookup(
    spark: SparkSession, data_dir: str, lookup: paging.EmailLookup = ROSTER_EMAIL_LOOKUP
) -> DataFrame:
    """Resolve each alert's on-call email through `lookup`, with bounded concurrency per task.

    Each call receives the `event_id` and its assigned `slot`, `engineer` and `email`, so the
    lookup doesn't need its own copy of the roster. The default lookup returns that `email`.
    """
    events = load_table(spark, data_dir, "pager_events").select("event_id")
    roster = _on_call(spark, data_dir)
    n_rows = events.count()
    alerts = paging.assign_roster(
        paging.number_alerts(events, n_rows, "reply_no"), roster
    )
    replies = paging.lookup_emails(
        alerts, n_rows, lookup, ["event_id", *roster.columns]
    )
    return replies.select("reply_no", "event_id", "email")


ADDRESS_REPLIES_SQL = f"""
WITH {sql.ASSIGNED_EVENTS}
SELECT row_number() OVER (ORDER BY event_id) - 1 AS reply_no, event_id, email FROM assigned
"""


def pager_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send pages for incoming alerts using a lookup service, exercising failure recovery.

    A lookup failure is injected on the last alert. The job then restarts with a healthy service.
    """
    events = load_table(spark, data_dir, "pager_events")
    path = create_scratch_folder(spark, "service-pager")
    job = ServicePager(
        spark,
        path,
        _make_team_email_lookup(down_at=events.agg(F.max("event_id")).first()[0]),
    )
    for stream in feed(events, ascending="event_id"):
        try:
            job.run(stream)
        except StreamingQueryException as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
            job = ServicePager(spark, path, _make_team_email_lookup())
            job.run(stream)
    return job.read()


SERVICE_NOTIFICATIONS_SQL = """
SELECT event_id, row_number() OVER (ORDER BY event_id) - 1 AS notification_no,
       application || '@oncall.example' AS email, 'notification sent to ' || email AS message
FROM (SELECT DISTINCT * FROM pager_events)
"""


def pager_engineer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per engineer per day and flag whether the engineer has a contact email."""
    events = load_table(spark, data_dir, "pager_events").drop("description").distinct()
    return paging.aggregate_daily_load(
        paging.assign_roster(events, _on_call(spark, data_dir))
    )


ENGINEER_LOAD_SQL = f"""
WITH {sql.ASSIGNED_EVENTS}
SELECT engineer, raised_at::DATE AS page_date, count(*) AS n_pages,
       count(DISTINCT application) AS n_applications, count(email) > 0 AS has_contact
FROM assigned
WHERE engineer IS NOT NULL
GROUP BY engineer, page_date
"""


def stream_pager_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming alerts by application to show how many pages each incident causes."""
    job = AlertSessionizer(spark, create_scratch_folder(spark, "bursts"))
    return job.catch_up(feed(load_table(spark, data_dir, "pager_events")))


BURSTS_SQL = """
WITH paused AS (
    SELECT *, raised_at > lag(raised_at) OVER in_time + INTERVAL 5 MINUTE AS follows_pause
    FROM (SELECT DISTINCT * FROM pager_events WHERE raised_at IS NOT NULL)
    WINDOW in_time AS (PARTITION BY application ORDER BY raised_at)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER in_time AS burst_no
    FROM paused
    WINDOW in_time AS (PARTITION BY application ORDER BY raised_at)
)
SELECT application, min(raised_at) AS first_at, max(raised_at) AS last_at, count(*) AS n_events
FROM numbered
GROUP BY application, burst_no
"""


def learned_pager_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the application for unlabeled alerts and a 20% holdout of labeled alerts.

    The model is trained on the remaining alerts and saved.
    """
    events = load_table(spark, data_dir, "pager_events")
    is_held_out = F.isnull("application") | (F.col("event_id") % 5 == 0)
    model_path = create_scratch_folder(spark, "alert-source")
    AlertSourceModel.fit(events.where(~is_held_out)).save(model_path)
    return AlertSourceModel.load(spark, model_path).predict(events.where(is_held_out))


def _on_call(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    roster = load_table(spark, data_dir, "pager_roster")
    return paging.join_roster_contacts(
        roster, load_table(spark, data_dir, "pager_contacts"), strict
    )


def _make_team_email_lookup(down_at: int | None = None) -> paging.EmailLookup:
    def lookup(alert: dict) -> str | None:
        if alert["event_id"] == down_at:
            raise ConnectionError(_INJECTED_FAILURE_MESSAGE)
        return (
            None
            if alert["application"] is None
            else f"{alert['application']}@oncall.example"
        )

    return lookup

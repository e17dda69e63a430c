"""The report change feed: de-duplicated events and the collection state they produce.

Every insert, update or replace sets all document fields, so a document's state after a run of
events is decided by its last event in (event_time, change_id) order alone: a delete removes
it, anything else sets it.  That turns the merge into one ``max_by`` aggregation per document
with partial aggregation, rather than a sequential replay, and makes it independent of the
order in which events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC_FIELDS = ["text", "hashes", "ip_addrs", "domains", "url", "publisher"]
EVENT_COLUMNS = ["change_id", "report_oid", "op", "event_time", "arrival_time"] + DOC_FIELDS
SETTING_OPS = ["insert", "update", "replace"]


def dedupe_deliveries(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``: its earliest delivery, plus ``n_deliveries``."""
    return changes.groupBy("change_id").agg(
        F.min_by(F.struct(*EVENT_COLUMNS), F.col("arrival_time")).alias("_e"),
        F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
    ).select(*[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS], "n_deliveries")


def event_key() -> F.Column:
    return F.struct("event_time", "change_id")


def last_events(events: DataFrame) -> DataFrame:
    """Each document's last event in (event_time, change_id) order, and its event count."""
    return events.groupBy("report_oid").agg(
        F.max_by(F.struct(*EVENT_COLUMNS), event_key()).alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("n_events"),
    )


def dump_start_state(reports: DataFrame) -> DataFrame:
    """For each document of the dump, its row with the greatest ``export_pos``."""
    return reports.groupBy("report_oid").agg(
        F.max_by(F.struct(*DOC_FIELDS, "published_at", "export_pos"), F.col("export_pos")).alias(
            "_start"
        )
    )


def merge_changes(reports: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """The collection after applying the feed to the dump.

    ``as_of`` (a timestamp literal or column) applies only events with ``event_time <= as_of``.
    Returns one row per live document: ``report_oid``, the six document fields,
    ``published_at`` (from the dump, null for documents the dump lacks), ``updated_at`` (time of
    the last applied event, null if none) and ``last_change_id``.
    """
    events = dedupe_deliveries(changes)
    if as_of is not None:
        events = events.where(F.col("event_time") <= as_of)
    last = last_events(events)
    start = dump_start_state(reports)
    joined = start.join(last, "report_oid", "full_outer")
    has_event = F.col("_last").isNotNull()
    fields = [
        F.when(has_event, F.col(f"_last.{c}")).otherwise(F.col(f"_start.{c}")).alias(c)
        for c in DOC_FIELDS
    ]
    return joined.where(
        ~has_event | (F.col("_last.op") != F.lit("delete"))
    ).select(
        "report_oid",
        *fields,
        F.col("_start.published_at").alias("published_at"),
        F.col("_last.event_time").alias("updated_at"),
        F.col("_last.change_id").alias("last_change_id"),
        F.col("_last.op").alias("last_op"),
    )


def deleted_documents(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Documents whose last event is a delete: ``report_oid, deleted_at, in_dump, n_events``."""
    last = last_events(dedupe_deliveries(changes)).where(F.col("_last.op") == "delete")
    in_dump = reports.select("report_oid").distinct().withColumn("in_dump", F.lit(True))
    return last.join(in_dump, "report_oid", "left").select(
        "report_oid",
        F.col("_last.event_time").alias("deleted_at"),
        F.coalesce("in_dump", F.lit(False)).alias("in_dump"),
        "n_events",
    )


def orphan_events(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Update, replace and delete events of documents that did not exist before them.

    A document exists before an event if the dump holds it or it has an insert event earlier
    in (event_time, change_id) order.
    """
    events = dedupe_deliveries(changes)
    first_insert = (
        events.where(F.col("op") == "insert")
        .groupBy("report_oid")
        .agg(F.min(event_key()).alias("_first_insert"))
    )
    dump_ids = reports.select("report_oid").distinct()
    return (
        events.where(F.col("op").isin("update", "replace", "delete"))
        .join(dump_ids, "report_oid", "left_anti")
        .join(first_insert, "report_oid", "left")
        .where(F.col("_first_insert").isNull() | (F.col("_first_insert") >= event_key()))
        .select("change_id", "report_oid", "op", "event_time")
    )


def late_events(changes: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Events whose first delivery came more than ``max_delay_seconds`` after they happened."""
    events = dedupe_deliveries(changes)
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return events.select(
        "change_id", "report_oid", "op", "event_time", "arrival_time", delay.alias("delay_seconds")
    ).where(F.col("delay_seconds") > F.lit(max_delay_seconds))


def latest_versions(reports: DataFrame) -> DataFrame:
    """One row per document id of the dump: its most recently fetched row and ``n_versions``.

    Ties on ``fetched_at`` go to the greatest ``export_pos``.
    """
    cols = reports.columns
    return reports.groupBy("report_oid").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "export_pos")).alias("_r"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
    ).select(*[F.col(f"_r.{c}").alias(c) for c in cols], "n_versions")

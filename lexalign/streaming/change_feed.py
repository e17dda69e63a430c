"""Structured Streaming jobs over the report change feed.

Each job reads change files from a folder as a stream, keeps its state in a checkpoint folder
and writes its result table with ``foreachBatch``.  Restarting a job with the same checkpoint
resumes where it stopped; a micro-batch that is replayed after a failure rewrites the same
output, so nothing is counted twice.

Repeated deliveries are removed with streaming de-duplication on ``change_id``.  Where late
events must count however late they arrive, that state is kept without a watermark; use a
RocksDB state store for large feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexalign.functions.text import count_terms
from lexalign.operators import changes as ch
from lexalign.operators.matching import match_phrases
from lexalign.session import reliable_checkpoint

CHANGE_SCHEMA = (
    "change_id bigint, report_oid string, op string, event_time timestamp, "
    "arrival_time timestamp, text string, hashes array<string>, ip_addrs array<string>, "
    "domains array<string>, url string, publisher string"
)


def read_changes_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The change files under ``source`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def overwrite_table(path: str):
    """A ``foreachBatch`` function that replaces the table at ``path`` with each batch."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_to_end(query: StreamingQuery) -> None:
    query.processAllAvailable()
    query.stop()


def start_hourly_counts(
    spark: SparkSession, source: str, checkpoint: str, events_out: str, reports_out: str
) -> list[StreamingQuery]:
    """Count events and distinct documents per event-time hour and operation.

    Two queries share the de-duplicated stream: one counts events per (hour, op), the other
    counts (hour, op, document) triples after de-duplicating them, which is the number of
    distinct documents.  Both run in complete mode, so late events update their hour.
    """
    events = read_changes_stream(spark, source).dropDuplicates(["change_id"]).withColumn(
        "window_start", F.window("event_time", "1 hour").start
    )
    n_events = events.groupBy("window_start", "op").agg(F.count(F.lit(1)).alias("n_events"))
    n_reports = (
        events.dropDuplicates(["window_start", "op", "report_oid"])
        .groupBy("window_start", "op")
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )
    q1 = (
        n_events.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint}/events")
        .foreachBatch(overwrite_table(events_out))
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        n_reports.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint}/reports")
        .foreachBatch(overwrite_table(reports_out))
        .trigger(availableNow=True)
        .start()
    )
    return [q1, q2]


def read_hourly_counts(spark: SparkSession, events_out: str, reports_out: str) -> DataFrame:
    return (
        spark.read.parquet(events_out)
        .join(spark.read.parquet(reports_out), ["window_start", "op"])
        .select(
            "window_start",
            "op",
            F.col("n_events").cast("bigint").alias("n_events"),
            F.col("n_reports").cast("bigint").alias("n_reports"),
        )
    )


def start_watermarked_hourly_counts(spark: SparkSession, source: str, checkpoint: str, out: str) -> StreamingQuery:
    """Hourly event counts per operation, dropping events behind a 2-hour watermark.

    Each micro-batch writes the hours it changed to a folder of its own, so hours still open when
    the input ends are there too, and a batch that is repeated replaces itself.  Duplicate
    deliveries within the watermark count once.
    """
    events = (
        read_changes_stream(spark, source)
        .withWatermark("event_time", "2 hours")
        .dropDuplicatesWithinWatermark(["change_id"])
    )
    counts = events.groupBy(F.window("event_time", "1 hour"), "op").agg(
        F.count(F.lit(1)).alias("n_events")
    ).select(F.col("window.start").alias("window_start"), "op", "n_events")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/update={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_watermarked_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The last count written for each hour and operation."""
    updates = spark.read.parquet(out)
    return updates.groupBy("window_start", "op").agg(F.max_by("n_events", "update").alias("n_events"))


def start_publisher_term_counts(
    spark: SparkSession, source: str, checkpoint: str, out: str
) -> StreamingQuery:
    """Running per-publisher counts of setting events and of the terms in their text."""
    events = read_changes_stream(spark, source).dropDuplicates(["change_id"])
    counted = events.where(F.col("op").isin(*ch.SETTING_OPS) & F.col("text").isNotNull())
    agg = counted.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(count_terms(F.lower("text"))).alias("n_terms"),
    )
    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(overwrite_table(out))
        .trigger(availableNow=True)
        .start()
    )


# The upsert target: one row per document, deleted documents kept as tombstones so that an
# older event arriving later cannot bring them back.
# Fewest buckets of the upsert target, and the rows for each bucket of a larger one.  A micro-batch
# rewrites only the buckets that it touches.
TARGET_BUCKETS = 16
BUCKET_ROWS = 200_000
COMMIT_SCHEMA = "version int, bucket int, buckets int"
STATE_FIELDS = ch.DOC_FIELDS


def _bucket(buckets: int = TARGET_BUCKETS, col: str = "report_oid") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _state_rows(events: DataFrame) -> DataFrame:
    return events.select(
        "report_oid",
        *STATE_FIELDS,
        F.lit(None).cast("timestamp").alias("published_at"),
        "event_time",
        "change_id",
        "arrival_time",
        "op",
    )


def merge_state(rows: DataFrame) -> DataFrame:
    """Keep per document the row with the greatest (event_time, change_id).

    Seed rows carry null keys and so lose to any event; ``published_at`` comes from the seed.
    Deliveries of one event tie on that key; the earliest arrival wins, whether the copies come
    in one micro-batch or in different ones.  The merge is idempotent and independent of
    arrival order, which makes replays and repeated deliveries harmless.
    """
    key = F.struct(
        F.coalesce("event_time", F.lit("0001-01-01 00:00:00").cast("timestamp")),
        F.coalesce("change_id", F.lit(-(2**62)).cast("bigint")),
        F.coalesce(-F.unix_micros("arrival_time"), F.lit(-(2**62)).cast("bigint")),
    )
    latest = rows.groupBy("report_oid").agg(
        F.max_by(F.struct(*STATE_FIELDS, "event_time", "change_id", "arrival_time", "op"), key).alias("_s"),
        F.max("published_at").alias("published_at"),
    )
    return latest.select(
        "report_oid",
        *[F.col(f"_s.{c}").alias(c) for c in STATE_FIELDS],
        "published_at",
        F.col("_s.event_time").alias("event_time"),
        F.col("_s.change_id").alias("change_id"),
        F.col("_s.arrival_time").alias("arrival_time"),
        F.col("_s.op").alias("op"),
    )


def _write_version(rows: DataFrame, target: str, version: int, buckets: int) -> None:
    """Write the buckets of ``rows`` as a new version, and only then say that it counts."""
    rows.withColumn("bucket", _bucket(buckets)).write.mode("overwrite").partitionBy("bucket").parquet(
        f"{target}/rows/version={version}"
    )


def _commit(spark: SparkSession, target: str, version: int, touched: list[int], buckets: int) -> None:
    done = [(version, b, buckets) for b in touched]
    spark.createDataFrame(done, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/commits")


def _current(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """Each bucket's rows as its last complete version has them, or the last one ``before``."""
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target}/commits")
    if before is not None:
        commits = commits.where(F.col("version") < before)
    last = commits.groupBy("bucket").agg(F.max("version").alias("version"))
    return spark.read.parquet(f"{target}/rows").join(F.broadcast(last), ["bucket", "version"]).drop("version")


def seed_target(reports: DataFrame, target: str, buckets: int | None = None) -> None:
    """Create the upsert target from the dump: each document's row with the greatest export_pos.

    ``target`` must be a new folder.  By default there is a bucket for every ``BUCKET_ROWS`` rows.
    """
    start = ch.dump_start_state(reports).select(
        "report_oid",
        *[F.col(f"_start.{c}").alias(c) for c in STATE_FIELDS],
        F.col("_start.published_at").alias("published_at"),
        F.lit(None).cast("timestamp").alias("event_time"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp").alias("arrival_time"),
        F.lit(None).cast("string").alias("op"),
    )
    buckets = buckets or max(TARGET_BUCKETS, reports.count() // BUCKET_ROWS)
    _write_version(start, target, 0, buckets)
    _commit(reports.sparkSession, target, 0, list(range(buckets)), buckets)


def upsert_batch(target: str):
    """A ``foreachBatch`` function that merges a micro-batch of events into the target.

    Only the buckets the batch touches are read and merged.  They are written beside the old ones
    and count once a small commit file is there, so a stop at any point loses nothing: the repeated
    micro-batch starts again from the versions before it.  Old versions are never deleted here.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, batch_id + 1
        buckets = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target}/commits").agg(F.max("buckets")).first()[0]
        events = _state_rows(batch)
        # Bucket numbers are a bounded set (at most ``buckets`` values).
        touched = [r[0] for r in events.select(_bucket(buckets)).distinct().collect()]
        if not touched:
            return
        current = _current(spark, target, before=version).where(F.col("bucket").isin(touched)).drop("bucket")
        _write_version(merge_state(current.unionByName(events)), target, version, buckets)
        _commit(spark, target, version, touched, buckets)

    return apply


def start_upserts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Apply the change stream to the target table continuously (seed it first).

    A target belongs to one ``checkpoint``, whose micro-batch numbers name its versions.

    Repeated deliveries need no streaming de-duplication state: the merge keeps the earliest
    arrival of an event, so a copy delivered again, in the same micro-batch or after a
    restart, leaves the target unchanged.
    """
    stream = read_changes_stream(spark, source, max_files)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch(target))
        .trigger(availableNow=True)
        .start()
    )


def read_live_documents(spark: SparkSession, target: str) -> DataFrame:
    """Live documents of the target: tombstones removed, ``updated_at`` from the last event."""
    t = _current(spark, target)
    return t.where(F.col("op").isNull() | (F.col("op") != "delete")).select(
        "report_oid",
        *STATE_FIELDS,
        "published_at",
        F.col("event_time").alias("updated_at"),
    )


STREAM_MATCH_SCHEMA = (
    "label_tec string, original_phrase string, before string, matching_report_sentence string, "
    "after string, report_id string, rank bigint, cosine_score double, phrase_row bigint, "
    "sentence_ord bigint, batch_id bigint, micro_batch bigint"
)


def match_batch(phrases: DataFrame, out: str, batch_size: int = 5000, threshold: float = 0.7):
    """A ``foreachBatch`` function that matches phrases against the documents of a batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        docs = batch.where(F.col("op").isin(*ch.SETTING_OPS)).withColumn(
            "_order", F.struct("event_time", "change_id")
        )
        matches = match_phrases(
            docs,
            phrases,
            report_order="_order",
            similarity_threshold=threshold,
            batch_size=batch_size,
            with_keys=True,
        ).withColumn("micro_batch", F.lit(batch_id).cast("bigint"))
        matches = matches.drop("export_pos")
        matches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "micro_batch"
        ).parquet(out)

    return apply


def start_matching(
    spark: SparkSession, source: str, phrases: DataFrame, checkpoint: str, out: str, max_files: int | None = None
) -> StreamingQuery:
    """Match phrases against documents as the change feed inserts or rewrites them."""
    # A micro-batch has all columns of the stream, so only those that the match reads are moved.
    events = read_changes_stream(spark, source, max_files).select("change_id", "event_time", "op", "report_oid", "text")
    stream = events.dropDuplicates(["change_id"])
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(match_batch(phrases, out))
        .trigger(availableNow=True)
        .start()
    )

"""Streaming jobs run over the change table to completion.

Each job reads the change table as a file stream, runs until all available input is
processed and returns the table it wrote.  Stopping and restarting a job with the same
checkpoint folder resumes it without loss or double counting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexalign.session import scratch_path
from lexalign.sources import tables
from lexalign.streaming import change_feed as cf


def change_source(data_dir: str) -> str:
    """The change table as a stream source (a pattern naming its file or part files)."""
    return os.path.join(data_dir, f"{tables.CHANGES}*.parquet")


def change_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and documents per event-time hour and operation, late events included."""
    base = scratch_path(spark, "hourly")
    queries = cf.start_hourly_counts(
        spark, change_source(data_dir), f"{base}/checkpoint", f"{base}/events", f"{base}/reports"
    )
    for q in queries:
        cf.run_to_end(q)
    return cf.read_hourly_counts(spark, f"{base}/events", f"{base}/reports")


def stream_report_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-publisher counts of documents and terms from the change stream."""
    base = scratch_path(spark, "term-counts")
    cf.run_to_end(
        cf.start_publisher_term_counts(spark, change_source(data_dir), f"{base}/checkpoint", f"{base}/out")
    )
    return spark.read.parquet(f"{base}/out").select(
        "publisher",
        F.col("n_events").cast("bigint").alias("n_events"),
        F.col("n_terms").cast("bigint").alias("n_terms"),
    )


def stream_match_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase matches of documents as the change stream inserts or rewrites them."""
    base = scratch_path(spark, "stream-match")
    cf.run_to_end(
        cf.start_matching(
            spark,
            change_source(data_dir),
            tables.phrases(spark, data_dir),
            f"{base}/checkpoint",
            f"{base}/out",
        )
    )
    return spark.read.schema(cf.STREAM_MATCH_SCHEMA).parquet(f"{base}/out")

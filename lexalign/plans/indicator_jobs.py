"""Indicator index and indicator counts over the report collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexalign.operators.indicators import indicator_counts, indicator_index, indicator_mentions, indicator_periods
from lexalign.session import scratch_path
from lexalign.sources import tables


def report_indicator_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalised hash, address and domain named by each report."""
    return indicator_index(tables.reports(spark, data_dir))


def indicator_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reports and publishers name each indicator, and when it first appeared."""
    return indicator_counts(tables.reports(spark, data_dir))


def known_indicators_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known indicators that report texts mention, and whether the report also lists them."""
    return indicator_mentions(tables.reports(spark, data_dir))


def indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each report listed each indicator, written as a history table."""
    path = scratch_path(spark, "indicator-history")
    indicator_periods(tables.reports(spark, data_dir), tables.changes(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)

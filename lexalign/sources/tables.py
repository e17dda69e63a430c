"""Parquet tables of the report collection, its change feed, dropped files and phrases."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REPORTS = "threat_reports"
CHANGES = "report_changes"
FILES = "report_files"
PHRASES = "attack_phrases"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORTS)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHANGES)


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILES)


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PHRASES)

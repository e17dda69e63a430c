"""Indicators named by reports: file hashes, network addresses and domain names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexalign.functions.text import WHITESPACE
from lexalign.operators.changes import dedupe_deliveries, dump_start_state

# Indicator kinds and the list column that holds each.
KINDS = [("hash", "hashes"), ("ip", "ip_addrs"), ("domain", "domains")]


def normalize_indicator(col) -> F.Column:
    """Trimmed, lowercased, with each defanged '[.]' turned back into '.'."""
    return F.replace(F.lower(F.btrim(col, F.lit(WHITESPACE))), F.lit("[.]"), F.lit("."))


def tag_elements(col: str, kind: str) -> F.Column:
    """The elements of a list column as ``struct(kind, value)``, values normalised."""
    empty = F.array().cast("array<string>")
    return F.transform(
        F.coalesce(F.col(col), empty),
        lambda x: F.struct(F.lit(kind).alias("kind"), normalize_indicator(x).alias("value")),
    )


def explode_indicators(reports: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-empty indicator element of each report row: ``keep, kind, value``."""
    tagged = F.concat(*[tag_elements(col, kind) for kind, col in KINDS])
    return reports.select(*keep, F.inline(tagged)).where(
        F.col("value").isNotNull() & (F.col("value") != "")
    )


def indicator_index(reports: DataFrame) -> DataFrame:
    """Distinct (report_oid, kind, value) with the number of report rows naming it."""
    return (
        explode_indicators(reports, ["report_oid", "export_pos"])
        .groupBy("report_oid", "kind", "value")
        .agg(F.countDistinct("export_pos").cast("bigint").alias("n_rows"))
    )


def indicator_counts(reports: DataFrame) -> DataFrame:
    """Per indicator: reports and publishers naming it and its first publication time."""
    return (
        explode_indicators(reports, ["report_oid", "publisher", "published_at"])
        .groupBy("kind", "value")
        .agg(
            F.countDistinct("report_oid").cast("bigint").alias("n_reports"),
            F.countDistinct("publisher").cast("bigint").alias("n_publishers"),
            F.min("published_at").alias("first_published"),
        )
    )


# A word of letters, digits and the signs . : _ - that starts and ends with a letter or digit.
WORD = r"[a-z0-9](?:[a-z0-9.:_-]*[a-z0-9])?"
PORT = r":[0-9]+$"


def indicator_mentions(reports: DataFrame) -> DataFrame:
    """Known indicators in report texts: ``report_oid, kind, value, n_mentions, listed``.

    An indicator is known if any report lists it; ``listed`` tells whether this one does.  Case, a
    defanged '[.]' and a port after the value don't matter.  Words are counted per report before
    they meet the indicators.
    """
    index = indicator_index(reports).select("report_oid", "kind", "value", F.lit(True).alias("listed"))
    text = F.replace(F.lower("text"), F.lit("[.]"), F.lit("."))
    words = (
        reports.select("report_oid", F.explode(F.regexp_extract_all(text, F.lit(WORD), 0)).alias("word"))
        .groupBy("report_oid", "word")
        .agg(F.count("*").alias("n"))
    )
    readings = F.array_distinct(F.array("word", F.regexp_replace("word", PORT, "")))
    return (
        words.select("report_oid", "n", F.explode(readings).alias("value"))
        .join(index.select("kind", "value").distinct(), "value")
        .groupBy("report_oid", "kind", "value")
        .agg(F.sum("n").alias("n_mentions"))
        .join(index, ["report_oid", "kind", "value"], "left")
        .na.fill(False, ["listed"])
    )


def indicator_periods(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """``report_oid, kind, value, listed_from, listed_until``: when each report listed what, without gaps.

    A report has a version from the dump and one for each time at which events changed it; of events at
    one time the last decides.  ``listed_from`` is null for what the dump listed, ``listed_until`` for
    what is still listed.  The lists of a version are only compared with those of the version before.
    """
    lists = [column for _, column in KINDS]
    events = dedupe_deliveries(changes).groupBy("report_oid", F.col("event_time").alias("since")).agg(F.max_by(F.struct("op", *lists), "change_id").alias("to"))
    deleted = F.col("to.op") == "delete"
    later = events.select("report_oid", "since", *(F.when(~deleted, F.col(f"to.{c}")).alias(c) for c in lists))
    first = dump_start_state(reports).select("report_oid", F.lit(None).cast("timestamp").alias("since"), *(F.col(f"_start.{c}").alias(c) for c in lists))
    in_order = Window.partitionBy("report_oid").orderBy(F.asc_nulls_first("since"))
    versions = first.unionByName(later).withColumn("version", F.row_number().over(in_order)).withColumn("until", F.lead("since").over(in_order))
    listed = explode_indicators(versions, ["report_oid", "version", "since", "until"]).distinct()
    # Versions in a row keep this difference.
    place = F.row_number().over(Window.partitionBy("report_oid", "kind", "value").orderBy("version"))
    periods = listed.withColumn("run", F.col("version") - place).groupBy("report_oid", "kind", "value", "run")
    return periods.agg(F.min_by("since", "version").alias("listed_from"), F.max_by("until", "version").alias("listed_until")).drop("run")

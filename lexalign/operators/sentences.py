"""Report rows to numbered sentences, batches and context windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexalign.functions.text import caller_splitter, normalize_text, split_sentences
from lexalign.operators.ordinal import exclusive_running_sum
from lexalign.session import columnar_checkpoint as reliable_checkpoint

# Sentences that are looked up together.
RUN = 64
SENTENCE_COLUMNS = ["sentence_ord", "export_pos", "position", "report_id", "sentence"]


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Raise ``ValueError`` before any job runs if ``df`` lacks one of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} must contain columns {columns}; missing {missing}")


def segment_reports(
    reports: DataFrame,
    order_col: str = "export_pos",
    id_col: str = "report_oid",
    text_col: str = "text",
    segmenter: Callable[[str], list[str]] | None = None,
) -> DataFrame:
    """One row per sentence of every report, numbered over the whole collection.

    Reports are read in ``order_col`` order (unique per row).  Text is lowercased, stripped and
    split, by the built-in rule or the caller's ``segmenter``; null text gives no sentence.  Returns ``sentence_ord`` (0-based over all reports, in
    report then position order), ``export_pos`` (the report's order value), ``position`` (0-based
    within the report), ``report_id`` and ``sentence``.

    Numbering is a prefix sum of per-report sentence counts, computed by range rather than in
    one task, so it scales with the number of reports.  The result is checkpointed: it is read
    by several later steps and its numbers must not change if a task is rerun.
    """
    require_columns(reports, [id_col, text_col], "reports")
    split = caller_splitter(segmenter) if segmenter else split_sentences
    texts = reports.where(F.col(text_col).isNotNull()).select(
        F.col(order_col).alias("export_pos"),
        F.col(id_col).cast("string").alias("report_id"),
        split(normalize_text(text_col)).alias("_sentences"),
    )
    counts = texts.select("export_pos", F.size("_sentences").cast("bigint").alias("_n"))
    starts = exclusive_running_sum(counts, ["export_pos"], "_n", "_first_ord").select(
        "export_pos", "_first_ord"
    )
    # Without the hint Spark may judge the texts by the size of their file and broadcast all of them.
    numbered = texts.join(starts.hint("shuffle_hash"), "export_pos").select(
        "export_pos",
        "report_id",
        "_first_ord",
        F.posexplode("_sentences").alias("position", "sentence"),
    ).select(
        (F.col("_first_ord") + F.col("position")).cast("bigint").alias("sentence_ord"),
        "export_pos",
        F.col("position").cast("bigint").alias("position"),
        "report_id",
        "sentence",
    )
    # The sentence table feeds the term counts, the context windows and the match rows.
    # Materialising it once keeps the text from being scanned and split again for each.
    return reliable_checkpoint(numbered)


def assign_batches(sentences: DataFrame, batch_size: int | None) -> DataFrame:
    """Add ``batch_id`` and the 1-based ``rank`` of each sentence in its batch.

    Batches are consecutive runs of ``batch_size`` sentences in ``sentence_ord`` order; only the
    last may be short and a report may span several.  ``None`` puts every sentence in batch 0.
    """
    if batch_size is None:
        return sentences.withColumn("batch_id", F.lit(0).cast("bigint")).withColumn(
            "rank", (F.col("sentence_ord") + 1).cast("bigint")
        )
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    return sentences.withColumn(
        "batch_id", F.floor(F.col("sentence_ord") / F.lit(batch_size)).cast("bigint")
    ).withColumn("rank", (F.col("sentence_ord") % F.lit(batch_size) + 1).cast("bigint"))


def with_neighbours(
    found: DataFrame,
    sentences: DataFrame,
    width: int,
    scope: str,
) -> DataFrame:
    """``found`` with its sentences' columns and the text around them, ``before`` and ``after``.

    ``found`` holds ``sentence_ord``, which may repeat.  ``sentences`` holds ``sentence_ord``,
    ``sentence`` and the scope columns (``batch_id`` for scope ``batch``, ``export_pos`` for
    ``report``; ``corpus`` crosses every edge).  Up to ``width`` neighbours each side are joined
    by one space, '' when none.

    Sentences are moved once, in short runs that overlap by ``width``, so a run holds all that its
    sentences need.
    """
    if width < 0:
        raise ValueError("num_surrounding must be at least 0")
    if scope not in ("batch", "report", "corpus"):
        raise ValueError("context scope must be 'batch', 'report' or 'corpus'")
    scope_col = {"batch": "batch_id", "report": "export_pos", "corpus": None}[scope]

    def run_of(ord_col: Column) -> Column:
        return F.floor(ord_col / F.lit(RUN))

    ord_col, others = F.col("sentence_ord"), [c for c in sentences.columns if c != "sentence_ord"]
    runs = (
        sentences.select(F.explode(F.sequence(run_of(ord_col - width), run_of(ord_col + width))).alias("_run"), F.struct("sentence_ord", *others).alias("_s"))
        .repartition("_run")
        .groupBy("_run")
        .agg(F.array_sort(F.collect_list("_s")).alias("_run_sentences"))
    )
    near = F.filter("_run_sentences", lambda s: s["sentence_ord"].between(ord_col - width, ord_col + width))
    looked_up = found.withColumn("_run", run_of(ord_col)).join(runs, "_run").select(*found.columns, near.alias("_near"))
    own = looked_up.select("*", F.explode(F.filter("_near", lambda s: s["sentence_ord"] == ord_col)).alias("_own"))

    def side(beside: Callable[[Column], Column]) -> Column:
        def wanted(s: Column) -> Column:
            return beside(s["sentence_ord"]) & (s[scope_col] == F.col("_own")[scope_col]) if scope_col else beside(s["sentence_ord"])

        return F.array_join(F.transform(F.filter("_near", wanted), lambda s: s["sentence"]), " ")

    return own.select(
        *found.columns,
        *[F.col("_own")[c].alias(c) for c in others],
        side(lambda o: o < ord_col).alias("before"),
        side(lambda o: o > ord_col).alias("after"),
    )


def surrounding_in_batch(sentences: DataFrame, width: int) -> DataFrame:
    """Context of every sentence within its batch, as a window over the batch.

    A batch holds at most ``batch_size`` sentences, so each window partition is bounded.
    """
    if width < 0:
        raise ValueError("num_surrounding must be at least 0")
    w = Window.partitionBy("batch_id").orderBy("sentence_ord")
    if width == 0:
        return sentences.select(
            "sentence_ord", F.lit("").alias("before"), "sentence", F.lit("").alias("after")
        )
    return sentences.select(
        "sentence_ord",
        F.array_join(F.collect_list("sentence").over(w.rowsBetween(-width, -1)), " ").alias(
            "before"
        ),
        "sentence",
        F.array_join(F.collect_list("sentence").over(w.rowsBetween(1, width)), " ").alias(
            "after"
        ),
    )

"""TF-IDF fitted per batch corpus, as long tables of (row, term) weights.

A batch corpus is the sentences of one batch plus every phrase.  With ``n`` its row count
(rows without terms included) and ``df`` the rows holding a term:

    idf(x) = ln((1 + n) / (1 + df(x))) + 1
    w(d, x) = tf(d, x) * idf(x) / sqrt(sum over the terms y of d of (tf(d, y) * idf(y))^2)

A phrase has a different vector in every batch.  Its norm runs over all its terms, but only the
terms that occur in the batch's sentences can be shared with a sentence, so only those get a
row.  The rest of the norm needs no per-batch rows: for a term absent from the batch,
``idf = ln(1 + n) + a(x)`` with ``a(x) = 1 - ln(1 + pdf(x))`` (``pdf`` = phrases holding x), so the
phrase's squared norm over all its terms, as if none were present, is

    L^2 * S0 + 2 * L * S1 + S2,   L = ln(1 + n),  S0 = sum tf^2,  S1 = sum tf^2 a,  S2 = sum tf^2 a^2

and the terms that are present correct it by ``tf^2 * (idf^2 - idf_absent^2)``.  S0, S1 and S2 are
one row per phrase.  This avoids pairing every batch with every phrase term.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexalign.functions.text import extract_terms

# Sentences that are counted and scored in one task.
BLOCK = 5000


@dataclass
class TfidfFit:
    """The fitted long tables of one matching run.

    ``sentence_blocks``: batch_id, block, sentence_ord, terms (all of a sentence, in a list), with the
    sentences of a block in one partition.
    ``sentence_terms``: batch_id, sentence_ord, term, tf.
    ``sentence_weights``: batch_id, sentence_ord, term, tf, pdf, idf, weight.
    ``phrase_terms``: phrase_row, term, tf (the same in every batch).
    ``phrase_weights``: batch_id, phrase_row, term, tf, df, idf, weight, for phrase terms that
    occur in the batch's sentences.
    ``term_stats``: batch_id, term, sdf (sentences of the batch holding it), pdf, df, n, idf, for
    terms of the batch's sentences.
    ``batch_sizes``: batch_id, n_sentences, n.
    ``phrase_df``: term, pdf.
    ``n_phrases``: number of phrase rows in every batch corpus.
    """

    sentence_blocks: DataFrame
    sentence_terms: DataFrame
    sentence_weights: DataFrame
    phrase_terms: DataFrame
    phrase_weights: DataFrame
    term_stats: DataFrame
    batch_sizes: DataFrame
    phrase_df: DataFrame
    n_phrases: int


def term_counts(rows: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """``tf`` of every term in every row of ``rows``; rows without terms give none."""
    return (
        rows.select(*key_cols, F.explode(extract_terms(text_col)).alias("term"))
        .groupBy(*key_cols, "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("tf"))
    )


def idf_expr(n, df):
    return F.log((F.lit(1.0) + n) / (F.lit(1.0) + df)) + F.lit(1.0)


def term_blocks(texts: DataFrame, block: Column, key: str, text: str) -> DataFrame:
    """``batch_id, block, key, terms``: term lists of lowercased texts, each block in one partition.

    Terms are counted and scored inside a block, so the many rows of single terms are never written.
    The texts are moved, not their lists of terms, which take three times the room.  The filter makes
    all readers of the blocks ask for the same rows, so that Spark moves them once.
    """
    return (
        texts.select("batch_id", block.alias("block"), key, F.col(text).alias("content"))
        .where(F.col("batch_id").isNotNull() & F.col("block").isNotNull())
        .repartition("batch_id", "block")
        .groupBy("batch_id", "block", key)
        .agg(F.flatten(F.collect_list(extract_terms("content"))).alias("terms"))
    )


def sentence_blocks(sentences: DataFrame) -> DataFrame:
    return term_blocks(sentences, F.floor(F.col("sentence_ord") / BLOCK), "sentence_ord", "sentence")


def fit_tfidf(sentences: DataFrame, phrases: DataFrame) -> TfidfFit:
    """Fit TF-IDF for every batch corpus.

    ``sentences``: batch_id, sentence_ord, sentence (already lowercased).
    ``phrases``: phrase_row, sentence (lowercased, non-null; repeats are separate rows).
    """
    blocks = sentence_blocks(sentences)
    stf = (
        blocks.select("batch_id", "block", "sentence_ord", F.explode("terms").alias("term"))
        .groupBy("batch_id", "block", "sentence_ord", "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("tf"))
        .drop("block")
    )
    ptf = term_counts(phrases, ["phrase_row"], "sentence")
    n_phrases = phrases.count()

    pdf = ptf.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("pdf"))
    sizes = sentences.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sentences")
    ).withColumn("n", F.col("n_sentences") + F.lit(n_phrases))

    held = blocks.select("batch_id", F.explode(F.array_distinct("terms")).alias("term"))
    sdf = held.groupBy("batch_id", "term").agg(F.count(F.lit(1)).cast("bigint").alias("sdf"))
    stats = (
        sdf.join(pdf, "term", "left")
        .withColumn("pdf", F.coalesce("pdf", F.lit(0)).cast("bigint"))
        .withColumn("df", F.col("sdf") + F.col("pdf"))
        .join(sizes.select("batch_id", "n"), "batch_id")
        .withColumn("idf", idf_expr(F.col("n"), F.col("df")))
    )

    raw = stf.join(stats.select("batch_id", "term", "pdf", "idf"), ["batch_id", "term"]).withColumn(
        "_v", F.col("tf") * F.col("idf")
    )
    per_sentence = Window.partitionBy("batch_id", "sentence_ord")
    sentence_weights = raw.withColumn(
        "weight", F.col("_v") / F.sqrt(F.sum(F.col("_v") * F.col("_v")).over(per_sentence))
    ).drop("_v")

    # Per-phrase sums for the part of the norm that does not depend on the batch's sentences.
    absent_shift = F.lit(1.0) - F.log(F.lit(1.0) + F.col("pdf"))
    tf2 = F.col("tf") * F.col("tf")
    phrase_sums = (
        ptf.join(pdf, "term")
        .groupBy("phrase_row")
        .agg(
            F.sum(tf2).cast("double").alias("_s0"),
            F.sum(tf2 * absent_shift).alias("_s1"),
            F.sum(tf2 * absent_shift * absent_shift).alias("_s2"),
        )
    )

    present = stats.select("batch_id", "term", "pdf", "df", "n", "idf").join(ptf, "term")
    log_n = F.log(F.lit(1.0) + F.col("n"))
    idf_absent = log_n - F.log(F.lit(1.0) + F.col("pdf")) + F.lit(1.0)
    per_phrase = Window.partitionBy("batch_id", "phrase_row")
    phrase_weights = (
        present.withColumn(
            "_corr", tf2 * (F.col("idf") * F.col("idf") - idf_absent * idf_absent)
        )
        .withColumn("_corr_sum", F.sum("_corr").over(per_phrase))
        .join(phrase_sums, "phrase_row")
        .withColumn(
            "_norm2",
            log_n * log_n * F.col("_s0")
            + F.lit(2.0) * log_n * F.col("_s1")
            + F.col("_s2")
            + F.col("_corr_sum"),
        )
        .select(
            "batch_id",
            "phrase_row",
            "term",
            "tf",
            "df",
            "idf",
            (F.col("tf") * F.col("idf") / F.sqrt("_norm2")).alias("weight"),
        )
    )
    return TfidfFit(
        sentence_blocks=blocks,
        sentence_terms=stf,
        sentence_weights=sentence_weights,
        phrase_terms=ptf,
        phrase_weights=phrase_weights,
        term_stats=stats,
        batch_sizes=sizes,
        phrase_df=pdf,
        n_phrases=n_phrases,
    )


def last_batch_id(fit: TfidfFit) -> int | None:
    """The highest batch id (one number), or None when there are no sentences."""
    return fit.batch_sizes.agg(F.max("batch_id")).first()[0]


def every_batch_phrase_terms(fit: TfidfFit) -> DataFrame:
    """Phrase terms repeated for every batch: ``batch_id, phrase_row, term, tf``.

    Every batch corpus holds all phrases, so reporting a phrase's full vector per batch is, by
    definition, batches times phrase terms rows.  Batch ids are dense from 0, so the rows are
    generated by expanding each phrase term over the id range rather than by a join.
    """
    last = last_batch_id(fit)
    if last is None:
        return fit.phrase_terms.select(
            F.lit(None).cast("bigint").alias("batch_id"), "phrase_row", "term", "tf"
        ).where(F.lit(False))
    return (
        fit.phrase_terms.select(
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last).cast("bigint"))).alias(
                "batch_id"
            ),
            "phrase_row",
            "term",
            "tf",
        )
    )


def full_document_frequencies(fit: TfidfFit) -> DataFrame:
    """df and idf of every term of every batch corpus, phrase-only terms included.

    Returns ``batch_id, term, df, n, idf``.
    """
    in_sentences = fit.term_stats.select("batch_id", "term", "df", "n", "idf")
    phrase_vocab = fit.phrase_df
    last = last_batch_id(fit)
    if last is None:
        return in_sentences
    per_batch_vocab = phrase_vocab.select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last).cast("bigint"))).alias(
            "batch_id"
        ),
        "term",
        "pdf",
    )
    phrase_only = (
        per_batch_vocab.join(in_sentences.select("batch_id", "term"), ["batch_id", "term"], "left_anti")
        .join(fit.batch_sizes.select("batch_id", "n"), "batch_id")
        .select(
            "batch_id",
            "term",
            F.col("pdf").alias("df"),
            "n",
            idf_expr(F.col("n"), F.col("pdf")).alias("idf"),
        )
    )
    return in_sentences.unionByName(phrase_only)


def phrase_term_idf(fit: TfidfFit) -> DataFrame:
    """``batch_id, term, idf`` of every phrase term in every batch corpus, in its sentences or not."""
    last = last_batch_id(fit)
    batches = F.sequence(F.lit(0).cast("bigint"), F.lit(-1 if last is None else last).cast("bigint"), F.lit(1).cast("bigint"))
    every = fit.phrase_df.where(F.lit(last is not None)).select(F.explode(batches).alias("batch_id"), "term", "pdf")
    held = fit.term_stats.where("pdf > 0").select("batch_id", "term", "sdf")
    return (
        every.join(held, ["batch_id", "term"], "left")
        .join(fit.batch_sizes.select("batch_id", "n"), "batch_id")
        .select("batch_id", "term", idf_expr(F.col("n"), F.coalesce("sdf", F.lit(0)) + F.col("pdf")).alias("idf"))
    )


def full_phrase_weights(fit: TfidfFit) -> DataFrame:
    """Every phrase's whole vector in every batch: ``batch_id, phrase_row, term, weight``."""
    dfs = full_document_frequencies(fit)
    rows = every_batch_phrase_terms(fit).join(dfs, ["batch_id", "term"])
    v = F.col("tf") * F.col("idf")
    per_phrase = Window.partitionBy("batch_id", "phrase_row")
    return rows.select(
        "batch_id",
        "phrase_row",
        "term",
        (v / F.sqrt(F.sum(v * v).over(per_phrase))).alias("weight"),
    )


def fit_single_corpus(docs: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """TF-IDF over one corpus of all rows of ``docs`` (``text_col`` already lowercased).

    ``n`` counts every row, rows without terms included.  Returns ``key_cols, term, tf, df,
    weight`` with unit-length rows.  A very common term is one hot key of the join to its
    document frequency; adaptive execution splits that partition of the term rows.
    """
    n = docs.count()
    tf = term_counts(docs, key_cols, text_col)
    dfs = tf.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("df"))
    v = F.col("tf") * idf_expr(F.lit(n).cast("double"), F.col("df"))
    per_row = Window.partitionBy(*key_cols)
    return (
        tf.join(dfs, "term")
        .withColumn("_v", v)
        .select(
            *key_cols,
            "term",
            "tf",
            "df",
            (F.col("_v") / F.sqrt(F.sum(F.col("_v") * F.col("_v")).over(per_row))).alias(
                "weight"
            ),
        )
    )

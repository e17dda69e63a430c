"""A sentence splitter that learns from the collection which full stops end a sentence.

Words that open a sentence are others than words inside one.  So what follows ``syst.`` tells
whether it is an abbreviation: each following word adds the log of how much likelier it is as an
opening word than as any other.  Summed over all places where a word stands before a full stop, a
negative ratio marks an abbreviation.  A word hardly ever met without its full stop loses at each
place the log of how seldom other words stand before one.  That decides where the words that follow
tell little, such as names after ``mr.``

Opening words are first counted after question and exclamation marks and after words that mostly
stand without a full stop, then again after every word that is no abbreviation by the last count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexalign.functions.text import POSSIBLE_BREAK, WHITESPACE, normalize_text
from lexalign.session import reliable_checkpoint

PASSES = 3
# Added to every count, so that words met once or never decide nothing alone.
SMOOTHING = 2.0
# Log-likelihood ratio below which a word before full stops is an abbreviation.
LEAST_EVIDENCE = -3.0
# Largest part of a word's places without a full stop at which it counts as never without.
SELDOM = 0.01


def _core(token: Column) -> Column:
    """A word without punctuation at its ends; all numbers count as one."""
    return F.regexp_replace(F.regexp_replace(token, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""), r"^[0-9][0-9.,:-]*$", "0")


def _before_stop(piece: Column) -> Column:
    """The word before the full stop that ends ``piece``; '' if it ends in another mark."""
    return F.regexp_extract(piece, r"""["'(\[{]{0,3}(\S+)\.["')\]}]{0,3}$""", 1)


def possible_sentences(reports: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key, piece_no, piece, word``: texts cut wherever a sentence might end, ``word`` before the stop."""
    pieces = F.split(normalize_text(text), POSSIBLE_BREAK)
    return reports.where(F.col(text).isNotNull()).select(F.col(key), F.posexplode(pieces).alias("piece_no", "piece")).withColumn("word", _before_stop(F.col("piece")))


def learn_abbreviations(reports: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``word, n, evidence`` of every word whose full stop does not end a sentence.

    All texts count.  Only counts of words and of word pairs are shuffled.
    """
    tokens = F.split(F.btrim("piece", F.lit(WHITESPACE)), r"\s+")
    pieces = possible_sentences(reports, key, text).select(key, "piece_no", "word", tokens.alias("tokens"))
    before = F.lag("word").over(Window.partitionBy(key).orderBy("piece_no"))
    firsts = pieces.select(key, "piece_no", "word", _core(F.element_at("tokens", 1)).alias("next"))
    opening = firsts.select(before.alias("word"), "next").where("word is not null")
    pairs = reliable_checkpoint(opening.groupBy("word", "next").agg(F.count("*").alias("n")))
    inner = pieces.select(F.explode(F.slice("tokens", 2, F.size("tokens"))).alias("token"))
    free = F.count(F.when(_before_stop(F.col("token")) == "", 1)).alias("free")
    inside = reliable_checkpoint(inner.groupBy(_core(F.col("token")).alias("next")).agg(F.count("*").alias("inside"), free))
    known = F.coalesce("free", F.lit(0))
    met = pairs.groupBy("word").agg(F.sum("n").alias("n")).join(inside.withColumnRenamed("next", "word"), "word", "left")
    words = reliable_checkpoint(met.select("word", "n", (known > 2 * F.col("n")).alias("plain"), (known <= SELDOM * F.col("n")).alias("seldom")))
    ending = words.where(F.col("plain") | (F.col("word") == "")).select("word")
    stops = words.agg(F.sum("n")).first()[0] or 0
    tokens_inside = inside.agg(F.sum("inside")).first()[0] or 0
    habit = F.when(F.col("seldom"), F.col("n") * math.log((stops + tokens_inside + 1) / (stops + 1))).otherwise(0.0)
    for _ in range(PASSES):
        found = _context(pairs, inside, ending).join(words, "word").select("word", "n", (F.col("context") - habit).alias("evidence"))
        ending = reliable_checkpoint(found.where((F.col("word") == "") | (F.col("evidence") >= LEAST_EVIDENCE)).select("word"))
    return found.where((F.col("word") != "") & (F.col("evidence") < LEAST_EVIDENCE))


def _context(pairs: DataFrame, inside: DataFrame, ending: DataFrame) -> DataFrame:
    """``word, context``: the log-likelihood ratio that a sentence ends at the word's full stops.

    ``ending`` are the words taken to end sentences.  What follows a word is judged by the others.
    """
    marked = pairs.join(ending.withColumn("ends", F.lit(True)), "word", "left").withColumn("own", F.when(F.col("ends"), F.col("n")).otherwise(0))
    opens = marked.groupBy("next").agg(F.sum("own").alias("opens"))
    both = reliable_checkpoint(opens.join(inside, "next", "left").select("next", "opens", F.coalesce("inside", F.lit(0)).alias("inside")))
    total = both.agg(F.sum("opens").alias("opens")).first()["opens"] or 0
    others = inside.agg(F.sum("inside").alias("inside")).first()["inside"] or 0
    # Rare words are drawn to the share of openings among all words, which leaves their ratio near 1.
    share = min(max(total / max(total + others, 1), 1e-9), 1 - 1e-9)
    odds = (F.col("opens") - F.col("own") + SMOOTHING * share) / (F.col("inside") + SMOOTHING * (1 - share))
    ratio = F.log(odds * ((1 - share) / share))
    return marked.join(both, "next").groupBy("word").agg(F.sum(F.col("n") * ratio).alias("context"))


def split_by_model(reports: DataFrame, abbreviations: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key, position, sentence`` of every text; ``key`` is unique.

    ``abbreviations`` has ``word``.  Only white space between sentences is lost; null and blank texts
    give no sentence.
    """
    known = abbreviations.select("word", F.lit(True).alias("goes_on"))
    pieces = possible_sentences(reports, key, text).join(known, "word", "left")
    so_far = Window.partitionBy(key).orderBy("piece_no").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.coalesce(F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(so_far), F.lit(0))
    numbered = pieces.select(key, "piece_no", "piece", ended.cast("bigint").alias("position"))
    parts = F.array_sort(F.collect_list(F.struct("piece_no", "piece")))
    whole = F.btrim(F.array_join(F.transform(parts, lambda p: p["piece"]), ""), F.lit(WHITESPACE))
    return numbered.groupBy(key, "position").agg(whole.alias("sentence")).where("sentence != ''")


def learn_and_split(reports: DataFrame, key: str, model_path: str, text: str = "text") -> DataFrame:
    """Learn from ``reports``, save the abbreviations at ``model_path`` for later runs, and split."""
    learn_abbreviations(reports, key, text).write.parquet(model_path)
    return split_by_model(reports, reports.sparkSession.read.parquet(model_path), key, text)

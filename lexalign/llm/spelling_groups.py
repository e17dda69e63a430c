"""Spelling variants of words: each word led to the more frequent one it was meant to be.

Every word is closed by a terminator and turned round in all ways.  Two words that differ in one
replaced character have a rotation each that agrees up to its last character, the replaced one.
A word with one character more has a rotation that, without its last character, is a rotation of
the other.  Sorted by what stands before that character, near words lie side by side, and one scan
of a group tells each member how many neighbours it has and which is the most frequent.

A rotation is as long as its word, so 128 bits of hash stand for it in the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexalign.llm.words import ascii_lower
from lexalign.operators.ordinal import with_row_ordinal
from lexalign.session import reliable_checkpoint

LETTERS = "[A-Za-zÀ-ÿ]+"
END = "$"
MIN_CHARS = 5
MIN_COUNT = 3
# How many times as frequent the form of a word must be.
LEAD = 2


def document_words(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """``doc_id, word`` of every long enough run of letters in ``doc_id, text``, A-Z as a-z; null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.where(F.length("word") >= min_chars).select("doc_id", ascii_lower(F.col("word")).alias("word"))


def word_counts(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of every ``word`` that is long and frequent enough.

    Occurrences are counted before they are shuffled, so a very frequent word is no hot key.  Lengths
    are looked at last, once for each word instead of once for each occurrence.
    """
    met = words.groupBy("word").agg(F.count("*").alias("n"))
    return met.where(F.when(F.col("n") >= min_count, F.length("word")).otherwise(0) >= min_chars)


def rotations(words: DataFrame) -> DataFrame:
    """``range, range_b, skips, first, place, n``: each rotation of each word, whole and without its last character.

    ``skips`` tells them apart.  Leaving out either of two equal neighbours gives the same shorter
    word; ``first`` marks the one that counts.
    """
    word, at = F.col("word"), F.col("at")
    turned = words.select("place", "n", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    head = F.substring(word, F.lit(1), at)
    whole = F.concat(F.substring(word, at + 1, F.length(word)), F.lit(END), head)
    # The rotation that ends in the character at this place, without that character.
    prefix = F.concat(F.substring(word, at + 2, F.length(word)), F.lit(END), head)
    first = (at == 0) | (F.substring(word, at + 1, F.lit(1)) != F.substring(word, at, F.lit(1)))
    kinds = F.array(
        F.struct(whole.alias("text"), F.lit(False).alias("skips"), F.lit(False).alias("first")),
        F.struct(F.when(at < F.length(word), prefix).alias("text"), F.lit(True).alias("skips"), first.alias("first")),
    )
    each = turned.select("place", "n", F.explode(kinds).alias("r")).where("r.text is not null")
    return each.select(F.xxhash64("r.text").alias("range"), F.xxhash64(F.lit(1), "r.text").alias("range_b"), "r.skips", "r.first", "place", "n")


def neighbours(words: DataFrame) -> DataFrame:
    """``place, n_near, best``: how many words are near, and the most frequent (``n``, minus ``place``).

    Members of a group differ in one character, so a group holds at most one word for each letter.
    """
    group = Window.partitionBy("range", "range_b")
    me = F.struct("n", (-F.col("place")).alias("minus_place"))
    scanned = (
        rotations(words)
        .withColumn("members", F.count("*").over(group))
        .where("members > 1")  # most rotations are alone
        .withColumn("me", me)
        .withColumn("top", F.max(F.when(F.col("skips"), F.col("me"))).over(group))
        .withColumn("second", F.max(F.when(F.col("skips") & (F.col("me") != F.col("top")), F.col("me"))).over(group))
        .withColumn("replaced", F.count(F.when(F.col("skips"), 1)).over(group))
        .withColumn("shorter", F.max(F.when(~F.col("skips"), F.col("me"))).over(group))
        .withColumn("longer", F.max(F.when(F.col("first"), F.col("me"))).over(group))
        .withColumn("n_longer", F.count(F.when(F.col("first"), 1)).over(group))
    )
    other = F.when(F.col("me") == F.col("top"), F.col("second")).otherwise(F.col("top"))
    shorter = F.when(F.col("first"), F.col("shorter"))
    n_near = F.when(F.col("skips"), F.col("replaced") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).otherwise(F.col("n_longer"))
    best = F.when(F.col("skips"), F.greatest(other, shorter)).otherwise(F.col("longer"))
    found = scanned.select("place", n_near.alias("n_near"), best.alias("best")).where("n_near > 0")
    return found.groupBy("place").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``place, root`` from ``place, form``: the end of each chain of forms, null form at the end.

    Each round doubles the steps taken.  A form is at least twice as frequent as its word, so chains
    are short.
    """
    known = reliable_checkpoint(forms.select("place", F.coalesce("form", "place").alias("root")))
    while True:
        onward = known.select(F.col("place").alias("root"), F.col("root").alias("next"))
        after = reliable_checkpoint(known.join(onward, "root").select("place", "root", "next"))
        if after.where("next != root").isEmpty():
            return known
        known = after.select("place", F.col("next").alias("root"))


def spelling_groups(counts: DataFrame, lead: int = LEAD) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n`` (words are distinct).

    Near words differ by one character inserted, deleted or replaced.  The form of a word is its
    most frequent near word (the first in code-point order where several are), if it is ``lead``
    times as frequent; else null.  ``root`` follows forms to the last.  No words give no rows.
    """
    # Sorting looks at its input twice; the counts are stored so that texts are read once.
    words = reliable_checkpoint(with_row_ordinal(reliable_checkpoint(counts), ["word"], "place"))
    near = neighbours(words)
    judged = reliable_checkpoint(
        words.join(near, "place", "left").select(
            "place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("best.n") >= lead * F.col("n"), F.col("best")).alias("best")
        )
    )
    forms = judged.select("place", (-F.col("best.minus_place")).alias("form"))
    names = words.select(F.col("place").alias("at"), F.col("word").alias("name"))
    named = last_forms(forms).join(names, F.col("root") == F.col("at")).select("place", F.col("name").alias("root"))
    form = names.select(F.col("at").alias("form_place"), F.col("name").alias("form"))
    return (
        judged.join(named, "place")
        .join(form, -F.col("best.minus_place") == F.col("form_place"), "left")
        .select("word", "form", "root", "n", "n_near", F.col("best.n").alias("form_n"))
    )

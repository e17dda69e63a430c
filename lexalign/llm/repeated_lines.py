"""Lines that many documents share, such as menus and licence lines, kept in one document only.

Lines are exploded, normalised and hashed; a hash is counted over the documents that hold it.
Only hashes and places are shuffled to decide.  The places to drop then return to their document,
whose text is cut there and put together again in its old order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexalign.llm.words import ascii_lower
from lexalign.session import reliable_checkpoint

SPACES = " \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5
# A line held by more than this part of all (document, line) pairs is joined by broadcast; there
# are fewer such lines than one over this part, however large the corpus.
COMMON_PART = 1 / 2000


def line_key(line: Column) -> Column:
    """What makes lines equal: ASCII white space off both ends, A-Z as a-z."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def hash128(value: Column) -> Column:
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def _with_keeper(lines: DataFrame, min_documents: int) -> DataFrame:
    """Lines of ``doc_id, line`` found in ``min_documents`` or more, with ``keeper``, the largest id.

    The few lines that hold a large part of all rows are looked up in every task; the rows of the
    others are dealt by line, where none is large.
    """
    held = lines.groupBy("line", "doc_id").agg(F.lit(1)).groupBy("line")
    counted = reliable_checkpoint(held.agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_documents))
    pairs = counted.agg(F.sum("n")).first()[0] or 0
    common = counted.where(F.col("n") > pairs * COMMON_PART).select("line", F.col("keeper").alias("common_keeper"))
    rest = counted.where(F.col("n") <= pairs * COMMON_PART).select("line", F.lit(0).alias("part"), "keeper")
    # Rows that found their line already are spread, since the second join can't change them.
    part = F.when(F.col("common_keeper").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("doc_id", "at"), F.lit(1 << 20))).cast("int")
    looked_up = lines.join(F.broadcast(common), "line", "left").withColumn("part", part).join(rest, ["line", "part"], "left")
    return looked_up.withColumn("keeper", F.coalesce("common_keeper", "keeper")).where("keeper is not null")


def _without(lines: Column, drops: Column) -> Column:
    """``lines`` without those at the ascending places ``drops``, in time linear in both."""
    after = F.concat(F.array(F.lit(0)), F.transform(drops, lambda d: d + 1))
    upto = F.concat(drops, F.array(F.size(lines)))
    kept = F.zip_with(after, upto, lambda start, end: F.struct(start.alias("start"), (end - start).alias("length")))
    both = F.array(F.struct(lines.alias("lines"), kept.alias("kept")))
    # The one-element array binds both names, so that the text is split once and not once a piece.
    pieces = F.transform(both, lambda b: F.transform(b["kept"], lambda k: F.slice(b["lines"], k["start"] + 1, k["length"])))
    return F.flatten(F.element_at(pieces, 1))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``row`` (the whole row as it came), ``kept`` (its text), ``n_lines`` and ``n_dropped``.

    ``docs`` has ``doc_id`` and ``text``.  A line whose key has ``min_chars`` characters or more and
    stands in ``min_documents`` or more documents is dropped from all but the one with the largest
    id, which keeps each of its occurrences.  Rows with one id are one document; null is an id too,
    and the smallest.  A null or empty text is one empty line.  Every row stays, also one that loses
    all its lines; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    exploded = rows.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    long_lines = exploded.where(F.length("line") >= min_chars).withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
    hashed = long_lines.select("doc_id", "text_hash", "at", hash128(F.col("line")).alias("line"))
    dropped = (
        _with_keeper(hashed, min_documents)
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.array_sort(F.collect_set("at")).alias("drops"))
    )
    lines = F.split("text", "\n", -1)
    kept = F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(_without(lines, F.col("drops")), "\n"))
    return rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select(
        "row",
        kept.alias("kept"),
        F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("drops").isNull(), 0).otherwise(F.size("drops")).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))

"""Mixing sources to target weights by Pareto order sampling.

A source's target says how often its words are taken on average.  The whole part of that number
is given to each of its documents; the rest is the inclusion probability of one copy more.
Documents are ranked by random odds divided by inclusion odds, and the lowest ranks are taken
until the words of the source reach its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexalign.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
# Each pass fills what the last one left open with documents that still fit.
PASSES = 4
# Sizes are summed in cells of ranks, then in finer cells of the one where a source's gap ends.
LEVELS = 3
CELLS = 4096


def targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> list[tuple[str | None, int, float]]:
    """``(source, size, target)`` in order of sources, null last.

    Weights repeat along that order and share the sum of all sizes.  A target stops at
    ``max_repeats`` times its source's size; what is above goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, (s[0] or "").encode()))
    weight = [weights[k % len(weights)] for k in range(len(ordered))]
    total, out, open_ = float(sum(n for _, n in ordered)), [0.0] * len(ordered), set(range(len(ordered)))
    while open_:
        share = total / sum(weight[k] for k in open_)
        full = {k for k in open_ if weight[k] * share > max_repeats * ordered[k][1]}
        for k in full or open_:
            out[k] = max_repeats * ordered[k][1] if full else weight[k] * share
            total -= out[k] if full else 0
        open_ = open_ - full if full else set()
    return [(name, n, t) for (name, n), t in zip(ordered, out, strict=True)]


def _last_ranks(ranked: DataFrame, gaps: dict[int, int], passes: dict[int, list]) -> dict[int, tuple[float, int]]:
    """For each source, the rank below which its open documents fit its gap, and their words."""
    spark, done = ranked.sparkSession, {}
    todo = {place: (0.0, 0) for place, gap in gaps.items() if gap > 0}
    for level in range(1, LEVELS + 1):
        if not todo:
            break
        width = 1.0 / CELLS**level
        rows = [(place, passes[place], gaps[place], floor, used) for place, (floor, used) in todo.items()]
        marks = spark.createDataFrame(rows, "place int, passes array<struct<gap:long,rank:double>>, gap long, floor double, used long")
        running = F.sum("words").over(Window.partitionBy("place").orderBy("cell")) + F.col("used")
        cuts = (
            ranked.join(F.broadcast(marks), "place")
            .where((F.col("size") <= F.col("gap")) & ~_taken("passes"))
            .withColumn("cell", F.floor((F.col("rank") - F.col("floor")) / width))
            .where(F.col("cell").between(0, CELLS - 1))
            .groupBy("place", "gap", "used", "cell").agg(F.sum("size").alias("words"))
            .withColumn("upto", running)
            .groupBy("place")
            .agg(
                F.min(F.when(F.col("upto") > F.col("gap"), F.struct("cell", (F.col("upto") - F.col("words")).alias("used")))).alias("cut"),
                F.max("upto").alias("every"),
            )
        )
        found = {r["place"]: r for r in cuts.collect()}
        for place, (floor, used) in list(todo.items()):
            row = found.get(place)
            if row is None or row["cut"] is None:
                done[place] = (floor + width * CELLS, row["every"] if row else used)
                del todo[place]
            else:
                todo[place] = (floor + row["cut"]["cell"] * width, row["cut"]["used"])
    return done | todo


def _taken(passes: str) -> Column:
    """Whether a document that may get one more copy was reached by one of the passes."""
    return F.exists(passes, lambda p: (F.col("size") <= p["gap"]) & (F.col("rank") < p["rank"]))


def mix(docs: DataFrame, keep: list[str], weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The columns ``keep`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a null text has no words and a null source is
    a source of its own.  Ranks come from a hash of id and text, so a rerun takes the same
    documents, and rows that agree in both are taken or left together.  The driver holds one row
    for each source, never documents.
    """
    spark = docs.sparkSession
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52))
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = [F.col("source").alias("name"), size.alias("size"), ((chance + 0.5) / (1 << 52)).alias("u")]
    measured = reliable_checkpoint(docs.select(*sized))
    sizes = [(r["name"], r["n"]) for r in measured.groupBy("name").agg(F.sum("size").alias("n")).collect()]
    plan, rows, gaps = targets(sizes, weights, max_repeats), [], {}
    for place, (name, total, target) in enumerate(plan):
        whole = int(target / total + 1e-9) if total else 0
        gaps[place] = round(target - whole * total)
        rows.append((place, name, total, target, whole, gaps[place] / total if total else 0.0))
    sources = F.broadcast(spark.createDataFrame(rows, "place int, name string, source_size long, target double, whole int, chance double"))
    odds = F.col("u") * (1 - F.col("chance")) / ((1 - F.col("u")) * F.col("chance"))

    def ranked(some: DataFrame) -> DataFrame:
        rank = F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0)
        return some.join(sources, some["name"].eqNullSafe(sources["name"])).withColumn("rank", rank)

    ranks = ranked(measured).select("place", "size", "rank")
    passes: dict[int, list[tuple[int, float]]] = {place: [] for place in gaps}
    for _ in range(PASSES):
        for place, (rank, words) in _last_ranks(ranks, gaps, passes).items():
            passes[place].append((gaps[place], rank))
            gaps[place] -= words
    extra = spark.createDataFrame(list(passes.items()), "place int, passes array<struct<gap:long,rank:double>>")
    copies = F.col("whole") + F.when(_taken("passes"), 1).otherwise(0)
    every = ranked(docs.select(F.struct(*keep).alias("row"), *sized)).join(F.broadcast(extra), "place")
    return every.select("row.*", "size", "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, or repeated up to three times."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("whole_row"))
    return mix(rows, ["whole_row"]).where("copies > 0").select("whole_row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("whole_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix(docs, ["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

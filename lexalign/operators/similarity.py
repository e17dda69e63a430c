"""Exact cosine-threshold joins between weighted rows.

Comparing every phrase with every sentence is quadratic.  Only pairs that share a term can
score above zero, and a prefix filter cuts most of those without losing a match: order a
phrase's terms from the most to the least frequent and set aside the leading terms while their
squared weights sum to less than ``t^2``.  A sentence that shares only those terms scores below
``t`` (Cauchy-Schwarz, both vectors have unit length), so candidates come from the remaining,
rarer terms alone.

The join that finds a pair also adds up what its shared terms score.  What the terms set aside can
add is at most the product of the two vectors' lengths over them.  Pairs whose sum stays below
``t`` go; the few left are scored exactly on all shared terms.

Tables of terms are merged, never broadcast: a text takes far more room as terms than Spark expects
from the size of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexalign.session import reliable_checkpoint

# Matches are kept at ``score >= threshold - SCORE_SLACK`` so that sums taken in another order
# give the same set of pairs.
SCORE_SLACK = 1e-9
# The prefix bound is loosened a little more, so rounding in the cumulative sums can only add
# candidates, never drop one.
PREFIX_MARGIN = 1e-6


def index_terms(
    weights: DataFrame, key_cols: list[str], threshold: float, order_col: str | None
) -> DataFrame:
    """Rows of ``weights`` that a candidate must share: the vector minus its prefix.

    ``order_col`` ranks terms from common to rare (descending); ``None`` orders by term only.
    Adds ``_before``: the squared length of the vector over the terms that come before.
    """
    bound = max(threshold - PREFIX_MARGIN, 0.0)
    order = ([F.col(order_col).desc()] if order_col else []) + [F.col("term")]
    running = Window.partitionBy(*key_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    square = F.col("weight") * F.col("weight")
    upto = weights.withColumn("_upto", F.sum(square).over(running))
    return upto.where(F.col("_upto") >= F.lit(bound * bound)).withColumn("_before", F.col("_upto") - square).drop("_upto")


def score_candidates(
    candidates: DataFrame,
    left: DataFrame,
    right: DataFrame,
    group_cols: list[str],
    left_key: str,
    right_key: str,
) -> DataFrame:
    """Exact cosine of given pairs: ``group_cols, left_key, right_key, cosine_score``.

    Each candidate is expanded to the terms of its left vector (the short side) and joined to
    the right vector's weights on (key, term); the products are summed per pair.  Pairs without
    a shared term get no row.
    """
    return (
        candidates.join(
            left.select(*group_cols, left_key, "term", F.col("weight").alias("_lw")).hint("merge"),
            group_cols + [left_key],
        )
        .join(
            right.select(*group_cols, right_key, "term", F.col("weight").alias("_rw")).hint("merge"),
            group_cols + [right_key, "term"],
        )
        .groupBy(*group_cols, left_key, right_key)
        .agg(F.sum(F.col("_lw") * F.col("_rw")).alias("cosine_score"))
    )


def threshold_join(
    left: DataFrame,
    right: DataFrame,
    group_cols: list[str],
    left_key: str,
    right_key: str,
    threshold: float,
    left_order: str | None = "df",
    right_order: str | None = None,
) -> DataFrame:
    """All pairs (left row, right row) of the same group with cosine ``>= threshold``.

    ``left`` and ``right`` are long weight tables: ``group_cols``, their key, ``term``, ``weight``
    (unit vectors).  ``left_order`` ranks the left terms from common to rare (descending).  If
    ``right_order`` is given too, both sides drop their prefixes; the two orders must then be
    the same global order (for example document frequency in one shared corpus).  Returns
    ``group_cols, left_key, right_key, cosine_score``.  ``threshold`` must be above 0: pairs
    without a shared term all score 0.
    """
    if threshold <= 0:
        raise ValueError("threshold_join needs a threshold above 0")
    keys = group_cols + [left_key, right_key]
    probe = index_terms(left, group_cols + [left_key], threshold, left_order).select(
        *group_cols, left_key, "term", F.col("weight").alias("_lw"), F.col("_before").alias("_l_before")
    )
    right_weight = F.col("weight").alias("_rw")
    if right_order is not None:
        indexed = index_terms(right, group_cols + [right_key], threshold, right_order)
        build = indexed.select(*group_cols, right_key, "term", right_weight, F.col("_before").alias("_r_before"))
        right_rest = F.min("_r_before")
    else:
        build = right.select(*group_cols, right_key, "term", right_weight)
        right_rest = F.lit(1.0) - F.sum(F.col("_rw") * F.col("_rw"))
    # Every shared term after the first indexed one is in the sum; the others come before it.
    set_aside = F.sqrt(F.greatest(F.min("_l_before") * right_rest, F.lit(0.0)))
    candidates = (
        build.join(probe.hint("merge"), group_cols + ["term"])
        .groupBy(*keys)
        .agg((F.sum(F.col("_lw") * F.col("_rw")) + set_aside).alias("_most"))
        .where(F.col("_most") >= F.lit(threshold - PREFIX_MARGIN))
        .select(*keys)
    )
    scored = score_candidates(candidates, left, right, group_cols, left_key, right_key)
    return scored.where(F.col("cosine_score") >= F.lit(threshold - SCORE_SLACK))


def best_per_left(scores: DataFrame, left_key: str, right_key: str, top: int) -> DataFrame:
    """The ``top`` highest scores of each left row, with ``position`` from 1.

    Scores are compared on a 1e-9 grid, so that equal ones summed in another order tie; then the
    smaller ``right_key`` comes first.
    """
    best_first = Window.partitionBy(left_key).orderBy(F.round("cosine_score", 9).desc(), F.col(right_key))
    return scores.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= top)


def top_join(
    left: DataFrame, right: DataFrame, group_cols: list[str], left_key: str, right_key: str, top: int, left_order: str = "df"
) -> DataFrame:
    """For each left row, the ``top`` right rows with the highest cosine above 0, over all groups.

    Arguments are as for ``threshold_join``.  A first pass looks for good rows by the rarer half of
    each left vector alone and scores the ``top`` best of them exactly.  The lowest of these scores
    is what any other row must reach.  The second pass is a threshold join in which each left row
    has this threshold of its own.
    """
    vector = group_cols + [left_key]
    running = Window.partitionBy(*vector).orderBy(F.col(left_order).desc(), F.col("term")).rowsBetween(Window.unboundedPreceding, 0)
    square = F.col("weight") * F.col("weight")
    placed = reliable_checkpoint(
        left.select(*vector, "term", "weight", F.sum(square).over(running).alias("_upto")).withColumn("_all", F.max("_upto").over(Window.partitionBy(*vector)))
    )
    rarer = placed.where((F.col("_upto") - square >= F.col("_all") / 2) | (F.col("_upto") == F.col("_all")))
    good = best_per_left(shared_term_scores(rarer, right, group_cols, left_key, right_key), left_key, right_key, top)
    exact = score_candidates(good.select(*vector, right_key), left, right, group_cols, left_key, right_key)
    least = F.greatest(F.min("cosine_score") - PREFIX_MARGIN, F.lit(0.0))
    floors = reliable_checkpoint(exact.groupBy(left_key).agg(F.when(F.count("*") >= top, least).otherwise(0.0).alias("_floor")))
    probe = placed.join(floors, left_key, "left").withColumn("_floor", F.coalesce("_floor", F.lit(0.0))).where(F.col("_upto") >= F.col("_floor") * F.col("_floor"))
    met = probe.select(*vector, "term", "_floor", F.col("weight").alias("_lw"), (F.col("_upto") - square).alias("_before")).join(
        right.select(*group_cols, right_key, "term", F.col("weight").alias("_rw")).hint("merge"), group_cols + ["term"]
    )
    set_aside = F.sqrt(F.greatest(F.min("_before") * (F.lit(1.0) - F.sum(F.col("_rw") * F.col("_rw"))), F.lit(0.0)))
    most = met.groupBy(*vector, right_key).agg((F.sum(F.col("_lw") * F.col("_rw")) + set_aside).alias("_most"), F.first("_floor").alias("_floor"))
    candidates = most.where(F.col("_most") >= F.col("_floor")).select(*vector, right_key)
    scored = score_candidates(candidates, left, right, group_cols, left_key, right_key).where(F.col("cosine_score") > 0)
    return best_per_left(scored, left_key, right_key, top)


def shared_term_scores(
    left: DataFrame,
    right: DataFrame,
    group_cols: list[str],
    left_key: str,
    right_key: str,
) -> DataFrame:
    """Cosine of every pair that shares at least one term (every non-zero score).

    This is the full sparse product; use it only where every non-zero score is wanted.
    """
    return (
        left.select(*group_cols, left_key, "term", F.col("weight").alias("_lw"))
        .join(
            right.select(*group_cols, right_key, "term", F.col("weight").alias("_rw")).hint("merge"),
            group_cols + ["term"],
        )
        .groupBy(*group_cols, left_key, right_key)
        .agg(F.sum(F.col("_lw") * F.col("_rw")).alias("cosine_score"))
    )

"""Score thresholds learned per label from examples of right and wrong matches."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rising_fit(sums: list[float], counts: list[float]) -> list[float]:
    """Least-squares non-decreasing fit to means ``sums / counts`` of points in order of ``x``.

    Neighbouring blocks whose means fall are merged until none does.
    """
    blocks: list[list[float]] = []
    for total, count in zip(sums, counts, strict=True):
        blocks.append([total, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return [total / count for total, count, points in blocks for _ in range(int(points))]


def least_trusted_scores(points: DataFrame, precision: float = 0.8) -> DataFrame:
    """``label, threshold`` from ``label, score, right`` (0 or 1): the score from which matches can be trusted.

    The share of right matches is fitted as a rising function of the score; ``threshold`` is the least
    score at which it reaches ``precision``, null if it never does.  Equal scores are added up before
    they are brought together, so a group holds each score once.
    """
    met = points.groupBy("label", "score").agg(F.sum("right").cast("double").alias("right"), F.count("*").cast("double").alias("n"))

    def threshold(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score")
        fitted = rising_fit(rows["right"].tolist(), rows["n"].tolist())
        trusted = (s for s, p in zip(rows["score"], fitted, strict=True) if p >= precision - 1e-9)
        return pd.DataFrame({"label": [rows["label"].iloc[0]], "threshold": [next(trusted, None)]}).astype({"threshold": "float64"})

    found = met.groupBy("label").applyInPandas(threshold, "label string, threshold double")
    return found.withColumn("threshold", F.when(~F.isnan("threshold"), F.col("threshold")))

"""Near-duplicate embeddings by tiled comparison in principal-component order.

Unit vectors are turned so that their first components differ most, sorted by the first one and
cut into tiles.  Two tiles are compared on leading components first; what the rest can add is
bounded by the norms of the suffixes, and pairs that cannot reach the threshold are left.  Equal
vectors are compared once and counted with their copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexalign.operators.graph import connected_components, least_linked
from lexalign.session import reliable_checkpoint

TILE = 1024
MAX_BASIS_ROWS = 10_000
# Rounding of a sum of products never changes a cosine by more than this.
SLACK = 1e-12


def units(embeddings: pd.Series, width: int) -> np.ndarray:
    """Unit vectors in double precision; rows without a direction are all zero.

    Null vectors, those with null or non-finite components and zero vectors have no direction.  A
    shorter vector counts as filled up with zeros.
    """
    out = np.zeros((len(embeddings), width))
    for k, vector in enumerate(embeddings):
        if vector is not None and len(vector):
            out[k, : len(vector)] = np.asarray(vector, dtype=float)
    out[~np.isfinite(out).all(axis=1)] = 0
    largest = np.abs(out).max(axis=1, keepdims=True, initial=0)
    out /= np.where(largest > 0, largest, 1)
    norms = np.sqrt((out * out).sum(axis=1, keepdims=True))
    return out / np.where(norms > 0, norms, 1)


def principal_axes(vectors: DataFrame, width: int, max_rows: int = MAX_BASIS_ROWS) -> np.ndarray:
    """Orthogonal axes, those of most variance first, from at most about ``max_rows`` vectors.

    Any orthogonal axes give the same cosines; these let the comparison stop early.
    """
    share = min(1.0, max_rows / max(1, vectors.count()))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").toPandas()
    points = units(sample["embedding"], width)
    return np.linalg.eigh(points.T @ points)[1][:, ::-1]


def near_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine reaches ``threshold``."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    products, done = np.zeros((len(a), len(b))), 0
    for upto in sorted({min(a.shape[1], n) for n in (8, 24, a.shape[1])}):
        products += a[rows, done:upto] @ b[columns, done:upto].T
        done = upto
        rest = np.sqrt((a[rows, upto:] ** 2).sum(axis=1))[:, None] * np.sqrt((b[columns, upto:] ** 2).sum(axis=1))
        open_ = products + rest >= threshold - SLACK
        keep, also = open_.any(axis=1), open_.any(axis=0)
        rows, columns, products = rows[keep], columns[also], products[np.ix_(keep, also)]
    i, j = np.nonzero(products >= threshold)
    return rows[i], columns[j]


def _tiles(classes: DataFrame) -> DataFrame:
    """``tile, label, low, high, ids, copies, points``: up to ``TILE`` neighbours by first component."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def tile(part: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({
                "label": part["label"].iloc[:1], "low": part["first"].iloc[:1], "high": part["first"].iloc[-1],
                "ids": part["no"].to_numpy("int64").tobytes(), "copies": part["copies"].to_numpy("int64").tobytes(), "points": b"".join(part["point"]),
            })

        left = pd.DataFrame()
        for batch in batches:
            left = pd.concat([left, batch])
            ends = [*(np.flatnonzero(left["label"].diff().to_numpy()[1:]) + 1), len(left)]
            start = 0
            for end in ends:
                while end - start >= TILE or end < len(left):
                    upto = min(end, start + TILE)
                    if upto > start:
                        yield tile(left.iloc[start:upto])
                    start = upto
                    if start == end:
                        break
            left = left.iloc[start:]
        if len(left):
            yield tile(left)

    sorted_ = classes.repartitionByRange("label", "first", "no").sortWithinPartitions("label", "first", "no")
    cut_ = sorted_.mapInPandas(cut, "label int, low double, high double, ids binary, copies binary, points binary")
    return cut_.select(F.monotonically_increasing_id().alias("tile"), "*")


def _compare(batches: Iterator[pd.DataFrame], width: int, threshold: float) -> Iterator[pd.DataFrame]:
    """For each vector of a pair of tiles its linked copies, and a vector that stands for its group."""
    for batch in batches:
        for row in batch.itertuples():
            same = row.tile == row.other_tile
            ids = [np.frombuffer(x, np.int64) for x in (row.ids, row.other_ids)]
            copies = [np.frombuffer(x, np.int64) for x in (row.copies, row.other_copies)]
            a, b = (np.frombuffer(x).reshape(-1, width) for x in (row.points, row.other_points))
            i, j = near_pairs(a, b, threshold)
            if same:
                i, j = i[i < j], j[i < j]
            if not len(i):
                continue
            every, at = np.unique(np.concatenate([ids[0][i], ids[1][j]]), return_inverse=True)
            x, y = at[: len(i)], at[len(i) :]
            links = np.bincount(x, copies[1][j], len(every)) + np.bincount(y, copies[0][i], len(every))
            group = least_linked(x, y, len(every))
            yield pd.DataFrame({"no": every, "near": every[group], "links": links.astype("int64")})


def link_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, label, embedding``.

    Rows link when their labels are equal and not null and their cosine is at least ``threshold``.
    ``n_links`` counts the other rows linked directly, copies too; ``component_id`` is the least
    ``vec_id`` reachable.  A vector without a direction, see ``units``, links with nothing.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, width)
    axes = principal_axes(vectors, width)

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = units(batch["embedding"], width)
            usable = points.any(axis=1) & batch["label"].notna().to_numpy()
            # Equal vectors must get equal coordinates, so they are named before they are turned.
            names = [hashlib.blake2b(p.tobytes(), digest_size=16).digest() if u else None for p, u in zip(points, usable, strict=True)]
            turned = np.einsum("ij,jk->ik", points, axes)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"], "label": batch["label"].astype("Int32"), "name": names,
                "first": turned[:, 0], "point": [p.tobytes() for p in turned],
            })

    rows = reliable_checkpoint(
        vectors.select("vec_id", F.col("label").cast("int").alias("label"), "embedding")
        .mapInPandas(turn, "vec_id long, label int, name binary, first double, point binary")
    )
    classes = reliable_checkpoint(
        rows.where("name is not null").groupBy("label", "name")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("first").alias("first"), F.first("point").alias("point"))
        .withColumn("no", F.monotonically_increasing_id())
    )
    tiles = reliable_checkpoint(_tiles(classes))
    reach = float(np.sqrt(2 - 2 * threshold)) + SLACK
    places = tiles.select("tile", "label", "low", "high")
    other = places.toDF("other_tile", "label", "other_low", "other_high")
    pairs = places.join(other, "label").where(f"tile <= other_tile and other_low - high <= {reach!r} and low - other_high <= {reach!r}")
    left = tiles.select("tile", "ids", "copies", "points")
    right = left.toDF("other_tile", "other_ids", "other_copies", "other_points")
    compared = pairs.select("tile", "other_tile").join(left, "tile").join(right, "other_tile").mapInPandas(
        lambda batches: _compare(batches, width, threshold), "no long, near long, links long"
    )
    near = reliable_checkpoint(compared)
    groups = connected_components(near.select(F.col("no").alias("id")), near.select(F.col("no").alias("src"), F.col("near").alias("dst")))
    linked = near.groupBy("no").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("id", "no"), "no")
    known = classes.drop("point", "first").join(linked, "no", "left").withColumn("component", F.coalesce("component", "no"))
    known = known.join(known.groupBy("component").agg(F.min("id").alias("least")), "component")
    return (
        rows.join(known, ["label", "name"], "left")
        .select(
            "vec_id",
            F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
            F.coalesce("least", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors among all embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.93)

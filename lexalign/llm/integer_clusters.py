"""Vectors grouped around centroids, in whole numbers and plain column expressions.

Components are scaled to integers, so distances and sums are exact and every run gives the same
clusters, however the rows are dealt.  The centroids are literals of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexalign.session import reliable_checkpoint

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
# Up to here squared distances, and their sums over billions of vectors, fit 64 bits.
LARGEST = 2.0**10


def whole_vectors(vectors: DataFrame, column: str, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``v``: the components times ``scale``, rounded down.

    Vectors that are null, have another number of components, or a component that is null, not
    finite or larger than ``LARGEST`` are left out.
    """
    good = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)))
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where((F.size(column) == components) & good).withColumn("v", scaled)


def distance(v: Column, centroid: list[int]) -> Column:
    """Squared Euclidean distance to a literal centroid."""
    point = F.expr(f"array({', '.join(f'{c}L' for c in centroid)})")
    squares = F.zip_with(v, point, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)


def nearest(v: Column, centroids: list[list[int]]) -> Column:
    """``distance`` and ``cluster`` of the nearest centroid, the smaller number where two are as near."""
    return F.array_min(F.array(*(F.struct(distance(v, c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids))))


def first_centroids(vectors: DataFrame, key: str, clusters: int = CLUSTERS, seed: int = 1) -> list[list[int]]:
    """The vectors whose keys have the smallest hashes under ``seed``, in that order."""
    hashed = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256).alias("hash"), "v")
    return [list(r["v"]) for r in hashed.orderBy(F.asc_nulls_last("hash"), "v").limit(clusters).collect()]


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""
    width = range(len(centroids[0]))
    sums = [F.sum(F.col("v")[i]).alias(f"sum_{i}") for i in width]
    found = vectors.select("v", nearest(F.col("v"), centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*").alias("n"), *sums)
    out = list(centroids)
    for row in found.collect():  # one row a cluster
        out[row["cluster"]] = [row[f"sum_{i}"] // row["n"] for i in width]
    return out


def cluster_vectors(vectors: DataFrame, key: str, column: str, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """``key, cluster, distance, cluster_inertia, inertia, centroid`` of every usable vector.

    Inertia is the distance summed over a cluster, and over all.  Rows with one key count one by
    one.  With fewer vectors than clusters each starts one; without vectors there are no rows.
    """
    usable = whole_vectors(vectors.select(F.col(key).alias("key"), F.col(column).alias("vector")), "vector").select("key", "v")
    centroids = first_centroids(usable, "key", clusters)
    for _ in range(rounds if centroids else 0):
        centroids = moved(usable, centroids)
    best = nearest(F.col("v"), centroids) if centroids else F.lit(None).cast("struct<distance:long,cluster:int>")
    assigned = reliable_checkpoint(usable.select("key", best.alias("best")).select("key", "best.cluster", "best.distance"))
    sums = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    rows = [(k, sums[k], sum(sums.values()), c) for k, c in enumerate(centroids) if k in sums]
    about = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row a cluster, so this side is small whatever the number of vectors.
    return assigned.join(F.broadcast(about), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))

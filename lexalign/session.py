"""Session helpers: checkpoints, scratch folders and partition counts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; we only read it.  A local
    session without one (a test or a laptop run) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="lexalign-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a result must not change if it were computed again, for example row numbers
    taken from a range partitioning, and so that a lost executor re-reads rather than re-derives.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def columnar_checkpoint(df: DataFrame) -> DataFrame:
    """As ``reliable_checkpoint``, for large tables of text that several steps read.

    Columns are stored apart and packed, which takes a fraction of the room, and each step reads only
    those it needs.
    """
    path = scratch_path(df.sparkSession, "columns")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_for_cpu_work(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster's cores when its scan gives fewer partitions than that.

    Shingling and hashing whole report texts is CPU-bound per row.  A large table scans into
    many splits and is left alone; a table stored as one or a few files would otherwise run
    that work in one or a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder, for a job's own output."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/lexalign-{name}-{uuid.uuid4().hex}"

"""A result table in parts, of which each micro-batch rewrites those it touches.

A table is cut into parts, by day or month for results that belong to one and by
a hash of the key for others.  ``merge_batch`` merges a batch's changes with the
parts they fall in, writes these parts to a folder named for the batch id, and
then records them in a small commit log.  Readers take each part's newest
committed version, so they see complete batches, never a partial write.

Replaying a batch after a failure (same batch id) rebuilds the same parts from
the same earlier versions, so output is exactly-once together with the stream's
own checkpoint of source offsets.  Versions that newer ones replaced stay for
readers that are still scanning them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import scratch_path
from larder.sources.tables import overwrite_parquet

_LOG = "_commits"
KEY_PARTS = 64


def key_part(key: str) -> Column:
    """The part of a row by a hash of its key."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_PARTS))


def _part_paths(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """Folder of each part's newest committed version (optionally older than batch ``before``)."""
    try:
        log = spark.read.parquet(posixpath.join(root, _LOG))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    newest = log.groupBy("part").agg(F.max("batch_id").alias("batch_id")).collect()
    return {r["part"]: posixpath.join(_version_path(root, r["batch_id"]), f"part={r['part']}") for r in newest}


def _version_path(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"version={batch_id:012d}")


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def is_empty(spark: SparkSession, root: str) -> bool:
    """Whether nothing was committed to the table yet."""
    return not _part_paths(spark, root)


def read_current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table as of the last committed batch; without any rows if there is none."""
    return _read(spark, list(_part_paths(spark, root).values()), schema)


def merge_batch(
    changes: DataFrame,
    root: str,
    batch_id: int,
    schema: str,
    part: Column,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Commit ``merge(current, changes)`` for the parts that ``changes`` fall in.

    ``part`` gives the part of a row of the changes and of the table alike;
    ``schema`` is the table's.
    """
    spark = changes.sparkSession
    # Parquet takes a fraction of a checkpoint's space, which counts when a whole table is loaded.
    kept = scratch_path(spark, "changes")
    overwrite_parquet(changes, kept)
    changes = spark.read.schema(changes.schema).parquet(kept)
    touched = [str(r["part"]) for r in changes.select(part.alias("part")).distinct().collect()]
    if not touched:
        return
    known = _part_paths(spark, root, before=batch_id)
    current = _read(spark, [known[p] for p in touched if p in known], schema)
    merged = merge(current, changes).withColumn("part", part)
    # Rebalancing writes few files for each part and still splits a large part over tasks.
    merged.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(_version_path(root, batch_id))
    entries = spark.createDataFrame([(batch_id, p) for p in touched], "batch_id long, part string")
    entries.coalesce(1).write.mode("append").parquet(posixpath.join(root, _LOG))

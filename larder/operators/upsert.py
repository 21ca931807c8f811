"""Keeping one current record per key: upserts without a table format.

``newest_per_key`` picks, for every key, the row with the greatest ordering
tuple using ``max_by`` in an aggregation.  Spark reduces candidates inside
each task before the shuffle, so a key with millions of versions costs one
partial row per task, and no per-key sort is needed.

``merge_records`` is the upsert: stored rows and incoming rows compete under
the same ordering, so an incoming record older than the stored one changes
nothing, replays are harmless, and merging the same input twice gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_per_key(
    df: DataFrame, key: str, order: list[Column | str], columns: list[str] | None = None, first: bool = False
) -> DataFrame:
    """One row per ``key``: the values of ``columns`` from the row whose
    ``order`` tuple is greatest (NULL members sort lowest), or smallest with
    ``first``."""
    columns = columns or [c for c in df.columns if c != key]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    pick = F.min_by if first else F.max_by
    winner = pick(F.struct(*[F.col(c) for c in columns]), ordering).alias("__winner")
    return df.groupBy(key).agg(winner).select(key, *[F.col(f"__winner.{c}").alias(c) for c in columns])


# Where and when a merged record arrived, in the order that settles equal times; NULL for loaded records.
ARRIVAL = ("arrived_at", "file_name", "line_no")


def merge_records(stored: DataFrame, incoming: DataFrame, key: str, fields: list[str], time: str = "ts") -> DataFrame:
    """Current record per key from stored rows (with an ``origin`` column) and
    incoming feed rows (with the ``ARRIVAL`` columns).

    Winner: greatest ``time``; on equal times a feed record beats a loaded
    one, and among feed records the later arrival (then file, then line)
    wins.  The result keeps ``origin`` and the arrival columns and can be the
    next merge's ``stored``, so replaying any earlier drop changes nothing.
    """
    missing = {c: F.lit(None).cast(incoming.schema[c].dataType) for c in ARRIVAL if c not in stored.columns}
    columns = [key, *fields, "origin", *ARRIVAL]
    candidates = stored.withColumns(missing).select(columns)
    candidates = candidates.unionByName(incoming.withColumn("origin", F.lit("feed")).select(columns))
    return newest_per_key(candidates, key, [F.col(time), F.col("origin") == "feed", *ARRIVAL])

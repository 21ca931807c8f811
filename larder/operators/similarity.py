"""Near-duplicate sets by MinHash banding (locality-sensitive hashing).

Pairs of items whose sets (ingredient lines of a recipe) have a high Jaccard
similarity are found without comparing all pairs:

1. Items with identical sets are collapsed to one representative set, so
   mirrors and re-loads cost one signature.  Items sharing a set are all
   pairs of similarity 1 and are emitted directly.
2. Each distinct set gets ``BANDS * ROWS`` MinHash values, computed as one
   aggregation of ``min(xxhash64(line, seed))`` columns over its exploded
   lines (no per-hash row explosion).
3. The values are cut into ``BANDS`` bands of ``ROWS``; sets sharing any
   whole band become candidates through an equi-join on (band, band hash).
   A pair of similarity ``s`` becomes a candidate with probability
   ``1 - (1 - s**ROWS)**BANDS``: 0.9998 at s = 0.8 with 16 bands of 4.
4. Candidates are verified with their exact Jaccard similarity, and only
   pairs at or above the threshold are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import materialise

BANDS = 16
ROWS = 4


def similar_pairs(
    sets: DataFrame, item: str, elements: str, threshold: float, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Pairs (``{item}_a`` < ``{item}_b``, ``jaccard``) of items whose
    non-empty element arrays have Jaccard similarity >= ``threshold``."""
    keyed = sets.where(F.size(elements) > 0).select(
        item,
        F.array_sort(F.array_distinct(F.col(elements))).alias("__set"),
    ).withColumn("__key", F.sha2(F.to_json(F.col("__set")), 256))
    keyed = materialise(keyed)
    members = keyed.select(item, "__key")
    distinct_sets = keyed.groupBy("__key").agg(F.first("__set").alias("__set"))

    hashes = bands * rows
    # Hashing is CPU work out of proportion to the bytes: one partition per core.
    spread = distinct_sets.repartition(sets.sparkSession.sparkContext.defaultParallelism, "__key")
    lines = spread.select("__key", F.explode("__set").alias("__line"))
    signatures = lines.groupBy("__key").agg(
        *[F.min(F.xxhash64(F.col("__line"), F.lit(seed))).alias(f"__m{seed}") for seed in range(hashes)]
    )
    band_keys = signatures.select(
        "__key",
        F.posexplode(
            F.array(
                *[F.xxhash64(*[F.col(f"__m{b * rows + r}") for r in range(rows)]) for b in range(bands)]
            )
        ).alias("__band", "__bucket"),
    )
    left = band_keys.select(F.col("__key").alias("__ka"), "__band", "__bucket")
    right = band_keys.select(F.col("__key").alias("__kb"), "__band", "__bucket")
    candidates = left.join(right, ["__band", "__bucket"]).where(F.col("__ka") < F.col("__kb"))
    candidates = candidates.select("__ka", "__kb").distinct()

    set_a = distinct_sets.select(F.col("__key").alias("__ka"), F.col("__set").alias("__sa"))
    set_b = distinct_sets.select(F.col("__key").alias("__kb"), F.col("__set").alias("__sb"))
    scored = candidates.join(set_a, "__ka").join(set_b, "__kb").select(
        "__ka",
        "__kb",
        (F.size(F.array_intersect("__sa", "__sb")) / F.size(F.array_union("__sa", "__sb"))).alias("jaccard"),
    )
    similar = scored.where(F.col("jaccard") >= F.lit(threshold))

    a, b = f"{item}_a", f"{item}_b"
    across = (
        similar.join(members.select(F.col(item).alias("__ia"), F.col("__key").alias("__ka")), "__ka")
        .join(members.select(F.col(item).alias("__ib"), F.col("__key").alias("__kb")), "__kb")
        .select(
            F.least("__ia", "__ib").alias(a),
            F.greatest("__ia", "__ib").alias(b),
            "jaccard",
        )
    )
    within = (
        members.select(F.col(item).alias(a), "__key")
        .join(members.select(F.col(item).alias(b), "__key"), "__key")
        .where(F.col(a) < F.col(b))
        .select(a, b, F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)

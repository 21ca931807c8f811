"""Approximate counts that stay cheap at any scale.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
registers merge inside each task, so skewed groups cost nothing extra.  A
HyperLogLog estimate is not exact even for small counts, so counts whose
estimate falls below ``EXACT_BELOW`` are recounted exactly; that second pass
only touches the rows of small groups, whose distinct values are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import bounded

# Relative standard deviation of the HyperLogLog++ estimates (about 1%).
RSD = 0.01
# Estimates below this are replaced by exact counts.
EXACT_BELOW = 2_000


def distinct_estimates(df: DataFrame, columns: dict[str, str], rsd: float = RSD) -> DataFrame:
    """One row: for each output name, the distinct non-NULL values of its column."""
    estimates = df.agg(*[F.approx_count_distinct(col, rsd).alias(out) for out, col in columns.items()]).first()
    values = {}
    for out, col in columns.items():
        estimate = estimates[out]
        if estimate < EXACT_BELOW:
            # A small count: recount exactly (few distinct values to keep).
            estimate = df.agg(F.count_distinct(col)).first()[0]
        values[out] = float(estimate)
    spark = df.sparkSession
    schema = ", ".join(f"`{out}` double" for out in columns)
    return spark.createDataFrame([tuple(values[out] for out in columns)], schema)


def grouped_distinct_estimates(
    df: DataFrame, group: str, columns: dict[str, str], rsd: float = RSD
) -> DataFrame:
    """Per value of ``group`` (NULL one group), the estimated distinct values of
    each column, exact for groups whose estimate is below ``EXACT_BELOW``."""
    estimates = df.groupBy(group).agg(
        *[F.approx_count_distinct(col, rsd).alias(out) for out, col in columns.items()]
    )
    out_cols = list(columns)
    small_any = F.lit(False)
    for out in out_cols:
        small_any = small_any | (F.col(out) < EXACT_BELOW)
    small_groups, _ = bounded(estimates.where(small_any).select(group))
    # Exact counts over the rows of small groups only.
    small_rows = df.join(small_groups, df[group].eqNullSafe(small_groups[group]), "left_semi")
    exact = small_rows.groupBy(group).agg(
        *[F.count_distinct(col).alias(f"__exact_{out}") for out, col in columns.items()]
    )
    merged = estimates.join(exact.withColumnRenamed(group, "__g"), estimates[group].eqNullSafe(F.col("__g")), "left")
    return merged.select(
        group,
        *[
            F.when(F.col(out) < EXACT_BELOW, F.col(f"__exact_{out}")).otherwise(F.col(out)).cast("double").alias(out)
            for out in out_cols
        ],
    )

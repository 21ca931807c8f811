"""Windows over a key of which some values are far more common than others.

A window needs all rows of a key in one task.  Most keys are small and can be taken
whole, but one that holds a large share of all rows (``salt``) would fill a task by
itself.  Only such keys are split by UTC day, so only their days need anything
carried from one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.times import utc_date
from larder.operators.joins import join_bounded, materialise


def split_common_keys(rows: DataFrame, on: list[str], time: str) -> DataFrame:
    """``rows`` with ``__common``, true for common keys and else NULL, and ``__day``, the UTC day of common keys' rows.

    Windows over ``on`` and ``__day`` take a common key day by day and any other whole.
    A key is common if it has more rows than a shuffle partition has on average, so there
    are never more common keys than partitions.  ``rows`` is read several times.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialise(rows.groupBy(*on).agg(F.count(F.lit(1)).alias("__rows")))
    total = counts.agg(F.sum("__rows")).first()[0] or 0
    common = counts.where(F.col("__rows") * partitions > total).select(*on, F.lit(True).alias("__common"))
    marked = join_bounded(rows, common, on, null_safe=True)
    return marked.withColumn("__day", F.when(F.col("__common"), utc_date(time)))

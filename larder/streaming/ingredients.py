"""Streaming jobs over ingredient price versions arriving in load order.

Rows often arrive after newer versions of their name (late rows).  Neither
job uses a watermark, because no row may be dropped for lateness: the kept
state is the result table itself, stored with ``larder.streaming.versioned``.
Each micro-batch is first reduced the same way (newest rows per name, or per-day
partial sums), so a hot name costs one partial row per task, and then merged
into the parts of the table that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.times import utc_date
from larder.operators.versions import latest_live_versions, latest_versions
from larder.streaming.versioned import key_part, merge_batch

INGREDIENT_DDL = (
    "id_ingredient bigint, ingredient_name string, price double, timestamp1 timestamp, deleted int, loaded_at timestamp"
)
LATEST_DDL = "id_ingredient bigint, ingredient_name string, price double, timestamp timestamp, deleted int"
DAILY_DDL = (
    "ingredient_name string, day date, versions bigint, price_sum double, min_price double, max_price double"
)


def ingredient_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingredient rows stored as Parquet files under ``path``, read in file order."""
    reader = spark.readStream.schema(INGREDIENT_DDL).option("recursiveFileLookup", "true")
    # By default, files more than a week older than the newest one are left out without notice.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(rows: DataFrame, merge, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_latest_ingredients(
    spark: SparkSession, rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the latest live versions per name (ties included) in ``table``.

    The newest rows of the stored table and of the batch compete again, so a
    late row is still weighed, and a later deletion never removes an older
    live version (deleted rows never enter).
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(
            latest_live_versions(batch), table, batch_id, LATEST_DDL, key_part("ingredient_name"),
            lambda current, changes: latest_versions(current.unionByName(changes), time="timestamp"),
        )

    return _start(rows, merge, checkpoint, trigger)


def daily_price_sums(rows: DataFrame) -> DataFrame:
    """Per name and UTC day of live priced versions: count, sum, min and max price."""
    live = rows.where((F.col("deleted") == 0) & F.col("price").isNotNull() & F.col("timestamp1").isNotNull())
    return live.groupBy("ingredient_name", utc_date("timestamp1").alias("day")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def start_daily_prices(
    spark: SparkSession, rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep daily price figures per name current in ``table``; late rows revise their day."""

    def add(current: DataFrame, changes: DataFrame) -> DataFrame:
        return current.unionByName(changes).groupBy("ingredient_name", "day").agg(
            F.sum("versions").alias("versions"),
            F.sum("price_sum").alias("price_sum"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(daily_price_sums(batch), table, batch_id, DAILY_DDL, F.date_format("day", "yyyy-MM"), add)

    return _start(rows, merge, checkpoint, trigger)


def daily_price_report(table: DataFrame) -> DataFrame:
    """The stored daily figures with the mean price."""
    return table.select(
        "ingredient_name",
        "day",
        "versions",
        (F.col("price_sum") / F.col("versions")).alias("avg_price"),
        "min_price",
        "max_price",
    )

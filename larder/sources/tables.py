"""Reading the catalogue tables and writing Parquet results."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file or folder holding table ``name`` in ``folder``."""
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` datasets."""
    return spark.read.parquet(table_path(folder, name))


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path`` with the rows of ``df``.

    The write keeps the partitioning of ``df``: no shuffle is added, each
    task writes its own file.
    """
    df.write.mode("overwrite").parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the Parquet dataset at ``path``."""
    df.write.mode("append").parquet(path)

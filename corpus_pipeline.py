"""From raw documents to training sequences, one stage after the other.

``run`` writes what each stage returns to the session's scratch folder and reads
it again for the next, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontamination import find_benchmark_items
from larder.llm.line_quality import measure_lines
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.packing import TOKENIZER_FILE, pack
from larder.llm.personal_data import mask_personal_data
from larder.session import scratch_path
from larder.sources.tables import read_table


def _counted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with ``n_chars`` counted again."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line rules reject, and the failed lines of the others."""
    return _counted(measure_lines(docs, cleaned="text").where("kept"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table in ``sf_dir``."""
    found = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("benchmark_items") == 0).select(*docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _counted(mask_personal_data(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut all tokens into training sequences; the tokenizer is in the folder TOKENIZER_DIR."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("personal_data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

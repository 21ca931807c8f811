"""Linking short texts to the names they most likely mean, spelling aside.

A text and a name are compared by the runs of three letters in their words, each
weighted by how few names have it.  Comparing every text with every name is avoided
exactly: a text that is covered to a share ``s`` has to share one of its rarest
runs, as many as together weigh more than ``1 - s``, so texts and names only meet
on those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_bounded, materialise

MIN_COVERED = 0.65


def _runs(text: Column) -> Column:
    """Distinct runs of three characters of each word, its ends included but not a plural s."""
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), F.regexp_replace(w, "(?<=..)s$", ""), F.lit(" ")))
    cut = F.transform(padded, lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - 2), lambda k: F.substr(w, k, F.lit(3))))
    return F.array_distinct(F.flatten(cut))


def _weighted(texts: DataFrame, text: str, weights: DataFrame, unseen: float) -> DataFrame:
    """Each distinct ``text`` with its runs as (weight, run), heaviest first, and their total."""
    runs = texts.select(text).where(F.col(text).isNotNull()).distinct().select(text, F.explode(_runs(F.lower(text))).alias("run"))
    runs = join_bounded(runs, weights, ["run"]).select(text, F.struct(F.coalesce("weight", F.lit(unseen)).alias("weight"), "run").alias("r"))
    listed = runs.groupBy(text).agg(F.sort_array(F.collect_list("r"), asc=False).alias("runs"))
    return listed.withColumn("total", _total(F.col("runs")))


def _total(runs: Column) -> Column:
    return F.aggregate(runs, F.lit(0.0), lambda total, r: total + r["weight"])


def link_texts(texts: DataFrame, text: str, names: DataFrame, name: str, min_covered: float = MIN_COVERED) -> DataFrame:
    """The best ``name`` for each distinct ``text``, with ``covered``, the share of the text's weight that the name has.

    Among names that cover a text equally the one with the least else in it wins, then
    the first in order.  Texts that no name covers to ``min_covered`` have no row, nor do
    NULL and texts without letters or digits.
    """
    names = materialise(names.select(name).where(F.col(name).isNotNull()).distinct())
    known = names.select(F.explode(_runs(F.lower(name))).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("names"))
    total = float(names.count())
    weights = materialise(known.select("run", F.ln((total + 1) / F.col("names")).alias("weight")))
    left = materialise(_weighted(texts, text, weights, F.ln(F.lit(total + 1))))
    right = materialise(_weighted(names, name, weights, F.lit(0.0)))

    # A text's rarest runs, up to the one with which the rest weighs too little to cover it.
    before = F.transform(F.sequence(F.lit(0), F.size("runs") - 1), lambda k: _total(F.slice("runs", F.lit(1), k)))
    telling = F.filter(F.arrays_zip(before.alias("before"), F.col("runs").alias("r")), lambda z: z["before"] <= F.col("total") * (1 - min_covered) + 1e-9)
    asked = left.select(text, F.explode(telling).alias("z")).select(text, F.col("z.r.run").alias("run"))
    offered = right.select(name, F.explode("runs.run").alias("run"))
    pairs = asked.join(offered, "run").select(text, name).distinct()

    pairs = pairs.join(left, text).join(right.select(name, F.col("runs").alias("name_runs"), F.col("total").alias("name_total")), name)
    shared = _total(F.array_intersect("runs", "name_runs"))
    scored = pairs.select(text, name, (shared / F.col("total")).alias("covered"), (F.col("name_total") - shared).alias("else"))
    fitting = scored.where(F.col("covered") >= min_covered)
    best = fitting.groupBy(text).agg(F.min(F.struct((-F.col("covered")).alias("missing"), "else", name)).alias("best"))
    return best.select(text, F.col(f"best.{name}").alias(name), (-F.col("best.missing")).alias("covered"))

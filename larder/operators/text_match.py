"""Many-to-many substring matching of texts against a table of patterns.

"Does this recipe's ingredient text mention this catalogue name?" pairs every
text with every pattern if done naively.  Instead the patterns' first ``HEAD``
bytes are listed with the lengths of the patterns that begin so.  Every
place of a text where such a head stands is cut to these lengths, and
what was cut is looked up among the whole patterns.  A place thus costs at most
one lookup for each length, however many patterns begin alike.  All of it is joins
and aggregations:

* texts are matched once per distinct lower-cased text, so repeated rows and
  copies cost nothing extra;
* heads and patterns are broadcast only when their size is within the
  bound; of larger pattern tables only hashes are, and the places that pass
  them meet the patterns in a shuffle join, where adaptive execution splits hot
  patterns;
* results are keyed by the text's digest, so callers join them back to their
  rows or pre-aggregated row counts without moving the texts.

Matching is on lower-cased text and pattern, with no word boundary; spaces
count and accents are not folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import bounded, materialise

# Bytes of a pattern that a place in a text is first compared with; shorter patterns use their whole text.
HEAD = 4


def _digest(text: Column) -> Column:
    """32 bytes that stand for a text in joins."""
    return F.unhex(F.sha2(text, 256))


def text_keys(texts: DataFrame, text: str) -> DataFrame:
    """Distinct lower-cased non-NULL texts with their digest: columns ``h``, ``t``.

    Texts are spread by digest over one partition per core of the cluster:
    looking through texts is CPU work out of proportion to their bytes,
    so size-based partition merging would leave too few tasks.
    """
    lowered = texts.select(F.lower(F.col(text)).alias("t")).where(F.col("t").isNotNull())
    keyed = lowered.withColumn("h", _digest(F.col("t")))
    return keyed.repartition(texts.sparkSession.sparkContext.defaultParallelism, "h").distinct()


def with_text_key(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with the matching key columns ``h`` and ``t`` of their text."""
    return rows.withColumn("t", F.lower(F.col(text))).withColumn("h", _digest(F.col("t")))


def pattern_index(patterns: DataFrame, pattern_id: str, pattern: str) -> DataFrame:
    """Each non-NULL pattern as lower-cased UTF-8 bytes: columns ``pattern_id`` and ``__p``."""
    lowered = F.lower(F.col(pattern)).cast("binary")
    return patterns.select(pattern_id, lowered.alias("__p")).where(F.col("__p").isNotNull())


def _places(texts: DataFrame, index: DataFrame) -> DataFrame:
    """``h``, ``t`` and ``__p``: what stands in each text where a pattern may begin, in the lengths of such patterns.

    Texts are cut as bytes: a character's place is only found by reading all before it.
    Heads meet by hash, since numbers are looked up several times faster; two with the
    same hash only cause more lookups of whole patterns.
    """
    size = F.least(F.octet_length("__p"), F.lit(HEAD)).alias("__size")
    heads = index.groupBy(size, F.xxhash64(F.substring("__p", 1, HEAD)).alias("__head"))
    heads = materialise(heads.agg(F.collect_set(F.octet_length("__p")).alias("__lengths")))
    sizes = [r[0] for r in heads.select("__size").distinct().collect()]
    heads, _ = bounded(heads.groupBy("__head").agg(F.array_distinct(F.flatten(F.collect_list("__lengths"))).alias("__lengths")))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.octet_length("t"), F.lit(1)))).alias("__pos")
    # The empty pattern is in every text, so it is only looked for at the first place.
    empty = F.when(F.col("__pos") == 1, F.xxhash64(F.lit("").cast("binary")))
    here = [F.xxhash64(F.substring("__bytes", F.col("__pos"), n)) if n else empty for n in sizes or [0]]
    places = texts.select("h", "t", F.col("t").cast("binary").alias("__bytes")).select("*", starts)
    places = places.select("*", F.explode(F.array(*here)).alias("__head")).join(heads, "__head")
    places = places.select("h", "t", "__bytes", "__pos", F.explode("__lengths").alias("__length"))
    return places.select("h", "t", F.substring("__bytes", F.col("__pos"), F.col("__length")).alias("__p"))


def substring_matches(texts: DataFrame, patterns: DataFrame, pattern_id: str, pattern: str) -> DataFrame:
    """Pairs (``h``, ``t``, ``pattern_id``) of distinct texts and the patterns they contain.

    ``texts`` has columns ``h`` and ``t`` (see ``text_keys``); ``patterns``
    has ``pattern_id`` and the ``pattern`` text.  NULL patterns match
    nothing, the empty one every text.  ``h`` is enough to join the pairs to other
    rows; without ``t`` no text is shuffled.
    """
    index, small = bounded(pattern_index(patterns, pattern_id, pattern))
    places = _places(texts, index)
    if not small:
        hashes, _ = bounded(index.select(F.xxhash64("__p").alias("__hash")).distinct())
        places = places.withColumn("__hash", F.xxhash64("__p")).join(hashes, "__hash", "left_semi")
        places = places.dropDuplicates(["h", "__p"])
    return places.join(index, "__p").select("h", "t", pattern_id).dropDuplicates(["h", pattern_id])

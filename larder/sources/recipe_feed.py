"""Typing the raw recipe drops: one JSON object per line.

Each line is parsed once into Spark's ``VARIANT`` type (``try_parse_json``),
which keeps every JSON value with its type, and once more for the text of its
fields as it was written.  The typed recipe columns follow the declared
``FEED_RECORD_SCHEMA``.  Parsing never fails a job: a line that is not one JSON object, or lacks a usable id or
time, is marked invalid with a reason instead.

A line is valid when it is one JSON object whose ``_id`` is an object with a
non-empty string ``$oid`` and whose ``ts`` is an object with an integer
``$date`` (milliseconds since 1970).  Text fields take a JSON string as is,
an ``ingredients`` array of strings joined with line feeds, any other
non-null value as its JSON text, and NULL when absent or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from larder.sources.json_lines import computed_once, with_json_object

# The latest time, in milliseconds since 1970, that a timestamp can hold; its negative is the earliest.
MAX_MILLIS = 9_223_372_036_854_775

# Text fields of a recipe record, in table order (after recipe_id).
TEXT_FIELDS = (
    "name",
    "ingredients",
    "url",
    "image",
    "source",
    "recipeYield",
    "datePublished",
    "prepTime",
    "cookTime",
    "description",
)

# The declared schema of a typed feed record.
FEED_RECORD_SCHEMA = StructType(
    [StructField("recipe_id", StringType())]
    + [StructField(name, StringType()) for name in TEXT_FIELDS]
    + [StructField("ts", TimestampType())]
)

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _field(value: Column, *path: str) -> Column:
    """The sub-value at a path of object keys, as a variant (NULL if absent)."""
    json_path = "$" + "".join(f'["{key}"]' for key in path)
    return F.try_variant_get(value, json_path, "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a variant: string, number, boolean, object, array or null."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def _is_integer(value: Column) -> Column:
    t = F.schema_of_variant(value)
    return t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def _joined_strings(value: Column) -> Column:
    """The elements of an array of strings, joined by line feeds; NULL for any other value."""
    strings = F.try_variant_get(value, "$", "array<string>")
    all_strings = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(strings, lambda s: s.isNull())
    return F.when(all_strings, F.array_join(strings, "\n"))


def parse_feed_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the typed record columns, ``valid`` and ``reason`` to raw lines.

    All input columns are kept.  Record columns are NULL on invalid lines.
    """
    parsed = with_json_object(lines, line, "__v")
    parsed = computed_once(parsed, __text=F.from_json(line, ", ".join(f"{name} string" for name in TEXT_FIELDS)))
    v = F.col("__v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    oid = _field(v, "_id", "$oid")
    date = _field(v, "ts", "$date")
    has_id = F.coalesce(
        (F.schema_of_variant(oid) == "STRING") & (F.try_variant_get(oid, "$", "string") != ""), F.lit(False)
    )
    millis = F.try_variant_get(date, "$", "bigint")
    has_ts = F.coalesce(_is_integer(date) & millis.between(-MAX_MILLIS, MAX_MILLIS), F.lit(False))
    reason = (
        F.when(~is_object, F.lit("malformed"))
        .when(~has_id, F.lit("missing_id"))
        .when(~has_ts, F.lit("missing_ts"))
    )
    with_reason = parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    valid = F.col("valid")
    record = {
        "recipe_id": F.when(valid, F.try_variant_get(oid, "$", "string")),
        **{name: F.when(valid, F.col("__text")[name]) for name in TEXT_FIELDS},
        "ts": F.when(valid, F.timestamp_millis(F.try_variant_get(date, "$", "bigint"))),
    }
    record["ingredients"] = F.when(valid, F.coalesce(_joined_strings(_field(v, "ingredients")), F.col("__text.ingredients")))
    return with_reason.withColumns(record).drop("__v", "__text")


def typed_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """Valid lines as recipe records with their line identity and arrival."""
    parsed = parse_feed_lines(lines, line).where(F.col("valid"))
    return parsed.select(*FEED_RECORD_SCHEMA.fieldNames(), "file_name", "line_no", "arrived_at")


def quarantined_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Invalid lines with the first reason that applies."""
    parsed = parse_feed_lines(lines, line).where(~F.col("valid"))
    return parsed.select("file_name", "line_no", F.col(line).alias("line"), "reason")


def top_level_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per top-level field of each line that is a JSON object:
    ``field`` and its ``json_type``; other lines give no rows."""
    fields = F.try_variant_get("__v", "$", "map<string, variant>")
    exploded = with_json_object(lines, line, "__v").select(F.explode(fields).alias("field", "__value"))
    return exploded.select("field", json_type(F.col("__value")).alias("json_type"))

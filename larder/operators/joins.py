"""Joins whose small side is broadcast only after its size is known.

A per-key summary (prices per name, ranks per distinct time) is usually tiny
next to the rows it is joined back to, but nothing bounds it in advance.
``join_bounded`` first materialises the small side into the shared
checkpoint folder (which also cuts its lineage, so a lost executor does not
recompute it), adds up its size, and broadcasts it only when that is within
``max_bytes``.  Beyond that it falls back to a shuffle join, where
adaptive execution splits partitions of hot keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NullType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from larder.session import checkpoint_root

# Largest small side, in bytes, that is sent whole to every executor.
MAX_BROADCAST_BYTES = 64 << 20


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def value_bytes(value: Column, kind: DataType) -> Column:
    """About the size of a value in memory: 16 bytes, and what texts and nested values hold."""
    if isinstance(kind, (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType, NullType)):
        return F.lit(16)
    if isinstance(kind, StructType):
        return reduce(lambda a, b: a + b, [value_bytes(value[f.name], f.dataType) for f in kind.fields], F.lit(16))
    if isinstance(kind, ArrayType):
        sizes = F.transform(value, lambda v: value_bytes(v, kind.elementType).cast("long"))
        return F.coalesce(F.aggregate(sizes, F.lit(16).cast("long"), lambda a, b: a + b), F.lit(16))
    if isinstance(kind, MapType):
        keys, values = ArrayType(kind.keyType), ArrayType(kind.valueType)
        return value_bytes(F.map_keys(value), keys) + value_bytes(F.map_values(value), values)
    return F.coalesce(F.octet_length(value.cast("string")), F.lit(0)) + 16


def bounded(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Materialise ``df``; return it, hinted for broadcast when it is small enough."""
    small = materialise(df)
    row_bytes = reduce(lambda a, b: a + b, [value_bytes(small[f"`{f.name}`"], f.dataType) for f in small.schema.fields])
    fits = (small.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
    return (F.broadcast(small) if fits else small), fits


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "left",
    null_safe: bool = False,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``small`` to ``big`` on the columns ``on``, broadcasting it if it fits.

    With ``null_safe`` NULL keys match each other (a NULL name is one group).
    The output has the columns of ``big`` followed by the other columns of
    ``small``.
    """
    right, _ = bounded(small, max_bytes)
    if not null_safe:
        return big.join(right, on, how)
    renamed = right.select(
        *[F.col(c).alias(f"__right_{c}") for c in on], *[c for c in right.columns if c not in on]
    )
    condition = reduce(lambda a, b: a & b, [big[c].eqNullSafe(renamed[f"__right_{c}"]) for c in on])
    return big.join(renamed, condition, how).drop(*[f"__right_{c}" for c in on])

"""A prefix trie over conversations: which openings they share, and what sharing them saves.

Every turn is known by a digest of its role and text.  Conversations with the same
turns are counted together first, so a crowd of copies is one row.  The distinct
ones are sorted and cut into ranges, and each task numbers the turns of its range
and grows a ternary search tree over those numbers, inserting the middle
conversation first to keep the branches even.  One pass from the last node to the
first then adds up members, leaves and savings.

Only nodes on the way to a range's first and last conversation can continue in
another range.  These few are merged by a digest of their whole path before their
totals are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import scratch_path

RANGE_TURNS = 250_000  # turns of the distinct conversations that one task holds as a tree
_IDS_TOGETHER = 10_000  # conversation ids joined into one text before hashing
_NO_MEMBERS = hashlib.sha256(b"").hexdigest()
_LAST_ID = np.iinfo(np.int64).max

NODE_SCHEMA = (
    "path binary, parent_path binary, top binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, chars long, ends_sha256 string"
)


def grow(sequences: list[list[int]]) -> tuple[list[int], list[int], list[int]]:
    """A ternary search tree over sorted ``sequences``: each node's turn and parent, and where each sequence ends.

    Node 0 is the root, and every node comes after its parent.
    """
    turn, parent, below, before, after = [-1], [-1], [0], [0], [0]
    ends = [0] * len(sequences)
    ranges = [(0, len(sequences))]
    while ranges:
        first, last = ranges.pop()
        if first == last:
            continue
        middle = (first + last) // 2
        ranges += [(first, middle), (middle + 1, last)]
        node = 0
        for wanted in sequences[middle]:
            links, at = below, node
            found = links[at]
            while found and turn[found] != wanted:
                links, at = (before if wanted < turn[found] else after), found
                found = links[at]
            if not found:
                found = links[at] = len(turn)
                turn.append(wanted)
                parent.append(node)
                for other in (below, before, after):
                    other.append(0)
            node = found
        ends[middle] = node
    return turn, parent, ends


def _nodes(table: pa.Table) -> pd.DataFrame | None:
    """All nodes of one range; those that other ranges may share have a ``path``, and sums without each other's."""
    keys = table.column("keys").combine_chunks()
    sizes = pc.list_value_length(keys).to_numpy()
    if not len(sizes):
        return None
    listed = keys.flatten().dictionary_encode()
    order = pc.sort_indices(listed.dictionary).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    turns = rank[listed.indices.to_numpy()]
    chars = np.zeros(len(order), dtype=np.int64)
    chars[turns] = table.column("chars").combine_chunks().flatten().to_numpy()
    names = listed.dictionary.take(pa.array(order)).to_pylist()
    edges = np.concatenate([[0], np.cumsum(sizes)])
    flat = turns.tolist()
    turn, parent, ends = grow([flat[a:b] for a, b in zip(edges[:-1], edges[1:])])

    size = len(turn)
    members, smallest, hashes = [0] * size, [int(_LAST_ID)] * size, [_NO_MEMBERS] * size
    rows = (table.column(name).to_pylist() for name in ("n", "conv_id", "ends_sha256"))
    for node, n, conv_id, digest in zip(ends, *rows):
        members[node], smallest[node], hashes[node] = n, conv_id, digest

    path: list[bytes | None] = [None] * size
    path[0] = b""
    for node in (ends[0], ends[-1]):
        way = []
        while path[node] is None:
            way.append(node)
            node = parent[node]
        for node in reversed(way):
            path[node] = hashlib.blake2b(path[parent[node]] + names[turn[node]], digest_size=16).digest()

    depth, top = [0] * size, [None] * size
    for node in range(1, size):
        depth[node] = depth[parent[node]] + 1
        if path[node] is not None:
            top[node] = top[parent[node]] or path[node]
    length = chars[turn].tolist()
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, 0, -1):
        above = parent[node]
        members[above] += members[node]
        smallest[above] = min(smallest[above], smallest[node])
        if path[node] is None:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * length[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    inside = [path[parent[node]] is None for node in range(1, size)]
    columns = {
        "path": path, "parent_path": [None, *(None if i else path[parent[k + 1]] for k, i in enumerate(inside))], "top": top,
        "depth": depth, "conv_id": smallest, "parent_conv_id": [None, *(smallest[parent[k + 1]] if i else None for k, i in enumerate(inside))],
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "chars": length, "ends_sha256": hashes,
    }
    return pa.table(columns, schema=_ARROW).slice(1)


_ARROW = pa.schema(
    [(n, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[t]) for n, t in (c.split() for c in NODE_SCHEMA.split(", "))]
)


def _grow_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if held:
        yield from _nodes(pa.Table.from_batches(held)).to_batches()


def _finish_shared(nodes: pd.DataFrame) -> pd.DataFrame:
    """Totals of merged nodes that share their first turn, from the deepest to the first."""
    nodes = nodes.sort_values("depth", ascending=False)
    at = {path: k for k, path in enumerate(nodes["path"])}
    above = [at.get(path) for path in nodes["parent_path"]]
    members, length, smallest = (nodes[c].tolist() for c in ("n_convs", "chars", "conv_id"))
    children, leaves, saved = (nodes[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens"))
    for node, parent in enumerate(above):
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * length[node]
        if parent is not None:
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    parents = pd.array([None if p is None else smallest[p] for p in above], dtype="Int64")
    return nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved, parent_conv_id=parents)


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each group's ids from rows in the order of groups and ids; nothing but the hash is held."""
    group, state = None, None
    for batch in batches:
        groups, hashes = [], []
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name == group:
                state.update(b"," + ids.encode())
                continue
            if group is not None:
                groups.append(group)
                hashes.append(state.hexdigest())
            group, state = name, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(groups, pa.binary()), pa.array(hashes, pa.string())], names=["same", "ends_sha256"])
    if group is not None:
        yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([state.hexdigest()])], names=["same", "ends_sha256"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def distinct_conversations(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Conversations with the same turns as one row: ``keys`` and ``chars`` of the turns, ``n``, smallest ``conv_id``, ``ends_sha256``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    narrow = turns.select("conv_id", F.struct("turn", digest.alias("key"), F.length(text).cast("long").alias("chars")).alias("t"))
    if members is not None:
        narrow = narrow.unionByName(members.select("conv_id").distinct(), allowMissingColumns=True)
    whole = narrow.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    whole = whole.select("conv_id", F.col("t.key").alias("keys"), F.col("t.chars").alias("chars"))
    same = F.unhex(F.sha2(F.concat(F.lit(b""), F.array_join(F.transform("keys", F.hex), "").cast("binary")), 256))
    whole = _stored(whole.withColumn("same", same), "conversations")

    groups = whole.groupBy("same").agg(
        F.any_value("keys").alias("keys"), F.any_value("chars").alias("chars"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")
    )
    # Ids are joined in bounded runs, so that a group of any size is hashed from few rows.
    run = F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("run")
    ids = whole.groupBy("same", run).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = ids.repartition("same").sortWithinPartitions("same", "run").select("same", "ids")
    return groups.join(ordered.mapInArrow(_hash_members, "same binary, ends_sha256 string"), "same").drop("same")


def build_trie(turns: DataFrame, members: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn`` (the order within a conversation, NULL first,
    equal ones by content), ``role`` and ``text`` (NULL reads as empty); other columns
    are ignored.  Repeated rows are turns of their own.  ``members`` may list
    conversations, in ``conv_id``, that can have no turns.  Without any conversation
    there are no rows.

    Columns: ``conv_id`` (smallest member), ``depth`` (0 is the root), ``parent_conv_id``,
    ``n_convs`` (conversations that start so), ``n_children``, ``n_leaves`` (openings below
    that nothing continues), ``saved_tokens`` (characters that need not be read again
    when members share the turns here and below) and ``ends_sha256`` (of the ids that
    end here, ascending and joined by commas).
    """
    groups = _stored(distinct_conversations(turns, members), "distinct-conversations")
    total = groups.agg(F.sum("n"), F.min("conv_id"), F.sum(F.size("keys"))).first()
    ranges = max(1, -(-(total[2] or 0) // range_turns))
    some = groups.where(F.size("keys") > 0)
    ordered = some.repartitionByRange(ranges, "keys").sortWithinPartitions("keys")
    nodes = _stored(ordered.mapInArrow(_grow_range, NODE_SCHEMA), "range-nodes")

    shared = nodes.where(F.col("path").isNotNull()).groupBy("path").agg(
        *[F.any_value(c).alias(c) for c in ("parent_path", "top", "depth", "parent_conv_id", "chars")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        # At most one range has conversations that end here.
        F.coalesce(F.min(F.when(F.col("ends_sha256") != _NO_MEMBERS, F.col("ends_sha256"))), F.lit(_NO_MEMBERS)).alias("ends_sha256"),
    )
    shared = _stored(shared.select(*nodes.columns).groupBy("top").applyInPandas(_finish_shared, NODE_SCHEMA), "shared-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own = nodes.where(F.col("path").isNull())
    below_shared = own.where(F.col("parent_path").isNotNull() & (F.col("depth") > 1)).drop("parent_conv_id").join(
        shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id")), "parent_path"
    )
    first_turns = own.where(F.col("depth") == 1).unionByName(shared.where(F.col("depth") == 1)).select(*columns)
    root = first_turns.agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    turnless = groups.where(F.size("keys") == 0).agg(F.coalesce(F.min("ends_sha256"), F.lit(_NO_MEMBERS)).alias("ends_sha256"))
    root = root.join(F.broadcast(turnless)).where(F.lit(total[0] is not None)).select(
        F.lit(total[1]).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(total[0]).cast("long").alias("n_convs"), "n_children", F.greatest(F.coalesce("n_leaves", F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), "ends_sha256",
    )
    return (
        root.unionByName(first_turns.withColumn("parent_conv_id", F.lit(total[1]).cast("long")))
        .unionByName(shared.where(F.col("depth") > 1).select(*columns))
        .unionByName(below_shared.select(*columns))
        .unionByName(own.where(F.col("parent_path").isNull()).select(*columns))
    )

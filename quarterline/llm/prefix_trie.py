"""Trie of shared conversation prefixes, by vertical bitmaps.

A shard is a run of conversations in order of their ids. For each place and turn
it has a bitmap of the conversations with that turn there. Going down from the
root, a node's bitmap and that of a turn at the next place give the child: its
members, their number, and those that end there. Only digests and lengths of the
turns are moved, never their texts.

A node of the whole trie is the sum of its parts in the shards. What has to be
counted once over all shards (children, leaves, stored text) is counted where the
node's smallest member is. So the trie is built twice: first to find how many
nodes each conversation is the smallest member of, which form the end of its path,
then to add everything up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.rows import join_counted, staged

# At most so many conversations, and turns, are in a shard; a longer conversation is a shard of its own.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 16
ROOT = bytes(16)

PARTS = "node binary, first long, n long, ends long"
FULL = ("node binary, first long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, parent binary, "
        "ends string")
NODES = ("node binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, parent binary, "
         "ends_sha256 string")


def conversation_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of (role, text) in order.

    Turns without a number come first, turns of equal number in order of role and
    text. A NULL role or text becomes empty. Rows without an id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text")))
    return (turns.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conv_id"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role, text))).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _digest(turn: Column) -> Column:
    # The length of the role parts it from the text.
    return F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(turn["role"]).cast("string"), turn["role"], turn["text"]), 256), 1, 32))


def _nodes(paths: list[list[bytes]]) -> tuple[list[bytes], list[int], list[int], list[int], list[int]]:
    """Nodes of a shard, parents first: names, parents, depths, bitmaps of members and of members that end there."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    lengths: dict[int, int] = defaultdict(int)
    for i, path in enumerate(paths):
        bit = 1 << i
        lengths[len(path)] |= bit
        for place in enumerate(path):
            postings[place] |= bit
    names, parents, depths, members, ends = [], [], [], [], []
    stack = [(ROOT, -1, 0, (1 << len(paths)) - 1)]
    while stack:
        name, parent, depth, inside = stack.pop()
        here, last = len(names), inside & lengths.get(depth, 0)
        names.append(name), parents.append(parent), depths.append(depth), members.append(inside), ends.append(last)
        rest = inside ^ last
        while rest:
            turn = paths[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            stack.append((blake2b(name + turn, digest_size=16).digest(), here, depth + 1, child))
            rest ^= child
    return names, parents, depths, members, ends


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[dict[str, list]]:
    """Columns of the shards' conversations."""
    shard: dict[str, list] = {}
    turns = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            for row in zip(*(column.to_pylist() for column in batch.slice(at, 512).columns)):
                n = len(row[1])
                if shard and (len(shard["conv_id"]) == most or turns + n > SHARD_TURNS):
                    yield shard
                    shard, turns = {}, 0
                turns += n
                for name, value in zip(batch.schema.names, row):
                    shard.setdefault(name, []).append(value)
    if shard:
        yield shard


def _batch(columns: list[list], schema: str) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.record_batch([pa.array(values, types[kind]) for values, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _parts(most: int):
    """Each shard's nodes with their smallest member and the numbers of members and ends."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, most):
            ids, paths = zip(*sorted(zip(shard["conv_id"], shard["path"])))
            names, _, _, members, ends = _nodes(paths)
            yield _batch([names, [ids[(m & -m).bit_length() - 1] for m in members],
                          [m.bit_count() for m in members], [e.bit_count() for e in ends]], PARTS)

    return parts


def _places(bitmap: int) -> Iterator[int]:
    """The places of the bits that are set, in order."""
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def _full(most: int):
    """Each shard's part of every number of its nodes; the conversations come in order of their ids."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, most):
            names, parents, depths, members, ends = _nodes(shard["path"])
            ids, owned_from, leaf, sizes = shard["conv_id"], shard["owned_from"], shard["leaf"], shard["sizes"]
            first = [(m & -m).bit_length() - 1 for m in members]
            # The smallest member of the whole trie's node is here if its own part of the path has begun.
            owned = [owned_from[c] <= depth for c, depth in zip(first, depths)]
            children, leaves, saved = [0] * len(names), [0] * len(names), [0] * len(names)
            for node in range(len(names) - 1, -1, -1):
                c, depth = first[node], depths[node]
                if owned[node] and leaf[c] and len(sizes[c]) == depth:
                    leaves[node] += 1
                if depth:
                    saved[node] += sizes[c][depth - 1] * (members[node].bit_count() - owned[node])
                    up = parents[node]
                    children[up] += owned[node]
                    leaves[up] += leaves[node]
                    saved[up] += saved[node]
            # The top of a conversation's own part hangs on another conversation's node.
            tops = [names[up] if own and up >= 0 and owned_from[c] == depth else None
                    for own, up, c, depth in zip(owned, parents, first, depths)]
            yield _batch([names, [ids[c] for c in first], depths, [m.bit_count() for m in members], children, leaves, saved, tops,
                          [",".join(str(ids[i]) for i in _places(e)) if e else None for e in ends]], FULL)

    return full


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of nodes, in order of node and smallest member, to whole nodes; lists of ends are hashed part by part."""
    node = None
    for batch in batches:
        done = []
        for name, first, depth, *numbers, parent, ends in zip(*(column.to_pylist() for column in batch.columns)):
            if node is None or name != node[0]:
                if node:
                    done.append(node)
                node = [name, first, depth, *numbers, parent, None]
            else:
                for i, number in enumerate(numbers, 3):
                    node[i] += number
                node[7] = node[7] or parent
            if ends is not None:
                if node[8] is None:
                    node[8] = sha256(ends.encode())
                else:
                    node[8].update(f",{ends}".encode())
        yield _finished(done)
    if node:
        yield _finished([node])


def _finished(nodes: list[list]) -> pa.RecordBatch:
    nothing = sha256().hexdigest()
    rows = [[*node[:8], node[8].hexdigest() if node[8] else nothing] for node in nodes]
    return _batch([list(column) for column in zip(*rows)] or [[]] * 9, NODES)


def prefix_trie(conversations: DataFrame, shard: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (conv_id, turns: array of (role, text)).

    Returns conv_id (smallest member), depth, parent_conv_id (NULL for the root),
    n_convs (members), n_children, n_leaves (nodes without children from here on),
    saved_tokens (bytes of turns from here on that need not be stored or computed
    again) and ends_sha256 (of the ids of the conversations that end here, in
    ascending order, joined by commas).

    A NULL or empty array is a conversation without turns, a member of the root
    alone. NULL roles and texts count as empty, rows without an id are left out.
    Of rows that repeat an id, the one whose turns' digests come last counts. An
    empty table has no nodes. Other columns are not read. The digests of one
    conversation's turns are handled in one task, texts are not.
    """
    turns = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    compact = conversations.filter("conv_id IS NOT NULL").select("conv_id", turns.alias("turns")).select(
        "conv_id", F.struct(F.transform("turns", _digest).alias("path"), F.transform("turns", lambda t: F.octet_length(t["text"])).alias("sizes"))
        .alias("all"))
    compact = staged(compact.groupBy("conv_id").agg(F.max("all").alias("all")).select("conv_id", "all.path", "all.sizes"), "conversations")

    parts = compact.select("conv_id", "path").mapInArrow(_parts(shard), PARTS)
    whole = parts.groupBy("node").agg(F.min("first").alias("conv_id"), F.sum("n").alias("n"), F.sum("ends").alias("ends"))
    owned = whole.groupBy("conv_id").agg(F.count("*").alias("owned"), F.max(F.col("n") == F.col("ends")).alias("leaf"))
    # A path of n turns has n + 1 nodes; a conversation that is nowhere the smallest member owns none.
    placed = staged(compact.join(owned, "conv_id", "left").select(
        "conv_id", "path", "sizes", (F.size("path") + 1 - F.coalesce("owned", F.lit(0))).alias("owned_from"),
        F.coalesce("leaf", F.lit(False)).alias("leaf")), "conversations")

    full = placed.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(_full(shard), FULL)
    nodes = staged(full.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_merge, NODES), "trie-nodes")

    # One node per conversation at most hangs on another conversation's node; that one may have very many children.
    hanging = nodes.filter("parent IS NOT NULL")
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                    F.col("n_children").alias("n"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own = nodes.filter("parent IS NULL").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return own.select(columns).unionByName(join_counted(hanging, parents, ["parent"]).select(columns))

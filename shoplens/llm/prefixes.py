"""The tree of shared beginnings of many conversations, and the tokens that sharing them saves.

Conversations become rows of turn ids, are sorted, and dealt in that order to shards. In a shard the
members of a node stand next to each other, and a new node starts wherever a row differs from the
one before in its column or an earlier one. All sums over subtrees are then sums over adjacent rows.
Only nodes on the first or last row of a shard can go on in another; their sums are added up, less
what both neighbours have counted.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpointed

#: Turns of different conversations aimed at in one shard.
SHARD_TURNS = 1_000_000
#: Columns of a matrix of turn ids. Only conversations that agree in all of them are compared further.
COLUMNS = 32
#: Stands for the end of a conversation and sorts before every turn id.
_END = np.iinfo(np.int64).min
_SUMS = ["n_convs", "n_children", "n_leaves", "carried", "distinct"]


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of ``role`` and ``text``, from a table with one row per turn.

    Turns are in the order of ``turn``, NULL first, ties by role and text. NULL roles and texts become empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda x: F.struct(x.role.alias("role"), x.text.alias("text"))).alias("turns"))


def conversation_ids(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the 64-bit ``ids`` and UTF-8 ``bytes`` of its turns, and one id for the whole ``path``.

    ``turns`` is an array of structs with ``role`` and ``text``; NULLs count as empty.
    """
    turns = F.coalesce("turns", F.expr("array()"))
    turn_id = lambda x: F.greatest(F.xxhash64(F.coalesce(x.role, F.lit("")), F.coalesce(x.text, F.lit(""))), F.lit(int(_END) + 1))
    return conversations.select(
        F.col("conv_id").cast("long"), F.transform(turns, turn_id).alias("ids"),
        F.transform(turns, lambda x: F.coalesce(F.octet_length(x.text), F.lit(0)).cast("long")).alias("bytes"),
    ).select("*", F.xxhash64("ids", F.size("ids")).alias("path"))


def prefix_tree(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``conversations`` comes from :func:`conversation_ids`. A conversation without turns belongs to the root alone.
    Rows that repeat a ``conv_id`` count as conversations of their own. An empty table gives an empty result.

    A node is known by its smallest member ``conv_id`` and its ``depth``; ``parent_conv_id`` is its parent's smallest
    member. ``n_convs`` counts its members, ``n_children`` its children, ``n_leaves`` the nodes without children in its
    subtree. ``saved_tokens`` adds up, over its subtree, the bytes of each node's last text for every member but one.
    ``path`` is that of the conversations that end at the node, NULL if none does.

    Equal conversations are merged before they are sorted. Turns are compared by 64-bit hashes, and one conversation's
    hashes have to fit into memory.
    """
    paths = checkpointed(conversations.groupBy("path", "ids", "bytes").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    shards = shards or 1 + (paths.agg(F.sum(F.size("ids") + 1)).first()[0] or 0) // SHARD_TURNS
    dealt = paths.repartitionByRange(shards, "ids").withColumn("shard", F.spark_partition_id())
    nodes = checkpointed(dealt.mapInArrow(
        shard_nodes, "shard int, depth long, conv_id long, parent_conv_id long, path long, key long, parent_key long, "
        "n_convs long, n_children long, n_leaves long, carried long, distinct long, "
        "first_keys array<long>, first_bytes array<long>, last_keys array<long>"))

    columns = ["conv_id", "depth", "parent_conv_id", "path", "key", "parent_key", *_SUMS]
    shared = nodes.where("key is not null").select(columns).unionByName(counted_twice(nodes), allowMissingColumns=True)
    shared = shared.groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"), F.max("path").alias("path"),
        F.max("parent_key").alias("parent_key"), *(F.sum(c).alias(c) for c in _SUMS))
    # At most two nodes of each depth and shard are shared, so this side of the join stays small.
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    tree = nodes.where("key is null").select(columns).unionByName(shared).join(parents, "parent_key", "left")
    return tree.select("conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs", "n_children",
                       "n_leaves", (F.col("carried") - F.col("distinct")).alias("saved_tokens"), "path")


def counted_twice(nodes: DataFrame) -> DataFrame:
    """What to take off the sums of nodes that two neighbouring shards hold.

    Both have counted the nodes that their border rows share as children, and the bytes of those nodes.
    Where the last row of a shard is the beginning of the next one's first, it ends at no leaf.
    """
    following = Window.orderBy("shard")
    borders = nodes.where("depth = 0").select(
        "last_keys", F.lead("first_keys").over(following).alias("first_keys"), F.lead("first_bytes").over(following).alias("first_bytes"))
    borders = borders.where("first_keys is not null").withColumn("common", F.size(F.array_intersect("last_keys", "first_keys")) - 1)
    return borders.select("*", F.explode(F.sequence(F.lit(0), "common")).alias("level")).selectExpr(
        "first_keys[level] as key", "cast(level as long) as depth", "0L as n_convs", "0L as carried",
        "if(level < common, -1L, 0L) as n_children", "if(size(last_keys) = common + 1, -1L, 0L) as n_leaves",
        "-aggregate(slice(first_bytes, greatest(level, 1), common - greatest(level, 1) + 1), 0L, (a, x) -> a + x) as distinct")


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard's rows, with sums as if there were no other shards.

    Nodes on the first or last row have a ``key``, equal for equal nodes of other shards; nodes below them have it as
    ``parent_key``. The root also tells the keys of all nodes on both rows.
    """
    table = pa.Table.from_batches([*batches])
    if not len(table):
        return
    ids, sizes = table["ids"].combine_chunks(), table["bytes"].combine_chunks().values.to_numpy()
    begins, ids = ids.offsets.to_numpy().astype(np.int64), ids.values.to_numpy()
    begins, length = begins[:-1], np.diff(begins)
    order, common = sorted_paths(ids, begins, length)
    begins, length = begins[order], length[order]
    n_convs, conv_id = table["n_convs"].to_numpy()[order], table["conv_id"].to_numpy()[order]
    path, shard = table["path"].to_numpy()[order], table["shard"][0].as_py()
    last = len(length) - 1
    first_keys, last_keys = (prefix_keys(ids[begins[row]:begins[row] + length[row]]) for row in (0, last))

    members = [np.arange(len(length))]
    while len(members[-1]):
        members.append(members[-1][length[members[-1]] >= len(members)])
    # Sums over the nodes of greater depth, kept at the row where each of them starts.
    n_children, n_leaves, carried, distinct = np.zeros((4, len(length)), np.int64)
    below = None
    for depth in range(len(members) - 2, -1, -1):
        rows = members[depth]
        starts = np.flatnonzero(common[rows] < depth)
        at = rows[starts]
        count = np.add.reduceat(n_convs[rows], starts)
        children = np.add.reduceat(n_children[rows], starts)
        size = sizes[begins[at] + depth - 1] if depth else np.zeros(1, np.int64)
        n_leaves[at] += children == 0
        carried[at] += count * size
        distinct[at] += size
        n_children[:] = 0
        n_children[at] = 1
        key = np.zeros(len(at), object)
        key[:] = None
        if length[last] >= depth:
            key[-1] = last_keys[depth]
        if length[0] >= depth:
            key[0] = first_keys[depth]
        node = {"depth": np.full(len(at), depth), "conv_id": np.minimum.reduceat(conv_id[rows], starts),
                "path": pa.array(path[at], mask=length[at] > depth), "key": key, "n_convs": count, "n_children": children,
                **{name: np.add.reduceat(sums[rows], starts) for name, sums in
                   (("n_leaves", n_leaves), ("carried", carried), ("distinct", distinct))}}
        if below:
            yield node_batch(shard, *below, parents=(at, node))
        below = at, node
    yield node_batch(shard, *below, borders=(first_keys, sizes[begins[0]:begins[0] + length[0]], last_keys))


def node_batch(shard: int, at: np.ndarray, node: dict, parents: tuple[np.ndarray, dict] | None = None,
               borders: tuple | None = None) -> pa.RecordBatch:
    """The nodes of one depth that start at the rows ``at``, with what they need to know of their parents."""
    parent_conv, parent_key = np.full((2, len(at)), None)
    if parents:
        above = np.searchsorted(parents[0], at, "right") - 1
        parent_key = parents[1]["key"][above]
        parent_conv = np.where(parent_key == None, parents[1]["conv_id"][above], None)
    lists = pa.list_(pa.int64())
    columns = {"shard": pa.array([shard] * len(at), pa.int32()), **node, "parent_conv_id": parent_conv, "parent_key": parent_key}
    names = ["shard", "depth", "conv_id", "parent_conv_id", "path", "key", "parent_key", *_SUMS]
    arrays = [x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in map(columns.get, names)]
    arrays += [pa.array([x] if borders else [None] * len(at), lists) for x in borders or [None] * 3]
    return pa.RecordBatch.from_arrays(arrays, [*names, "first_keys", "first_bytes", "last_keys"])


def sorted_paths(ids: np.ndarray, begins: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by their turn ids, and how many turns each has in common with the one before (first: -1)."""
    order, common = np.arange(len(length)), np.zeros(len(length), np.int64)
    tied, group, column = order.copy(), np.zeros(len(length), np.int64), 0
    while len(tied):
        rows = order[tied]
        at = column + np.arange(min(COLUMNS, max(1, int(length[rows].max()) - column)))
        inside = at < length[rows, None]
        turns = np.full(inside.shape, _END)
        turns[inside] = ids[(begins[rows, None] + at)[inside]]
        by = np.lexsort((*turns.T[::-1], group))
        order[tied], turns = rows[by], turns[by]
        changes = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
        together = group[1:] == group[:-1]
        common[tied[1:][together]] += (~changes[together]).sum(axis=1)
        # Rows that agree in all these columns, and do not end, are sorted by the next ones.
        equal = together & ~changes[:, -1] & (turns[1:, -1] != _END)
        group = np.cumsum(np.append(0, ~equal))
        going = np.append(False, equal) | np.append(equal, False)
        tied, group, column = tied[going], group[going], column + len(at)
    common[0] = -1
    return order, common


def prefix_keys(ids: np.ndarray) -> list[int]:
    """A 64-bit key for each beginning of a row, the empty one first."""
    keys = [b""]
    for turn in ids.tolist():
        keys.append(hashlib.blake2b(keys[-1] + turn.to_bytes(8, "little", signed=True), digest_size=8).digest())
    return [int.from_bytes(key, "little", signed=True) for key in keys]


def ended_digests(conversations: DataFrame) -> DataFrame:
    """``path`` and ``ends_sha256``, the SHA-256 of the ids of the conversations with that path.

    The ids are joined by commas in ascending order. They pass a task sorted and one batch at a time, so many equal
    conversations need little memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            paths = batch.column("path").to_numpy()
            texts = batch.column("conv_id").cast(pa.string()).fill_null("").to_pylist()
            cuts = np.flatnonzero(np.append(True, paths[1:] != paths[:-1])).tolist() + [len(paths)]
            done = []
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                part = ",".join(texts[start:end]).encode()
                if digest and current == paths[start]:
                    digest.update(b"," + part)
                    continue
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = paths[start], hashlib.sha256(part)
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.int64()), pa.array([x[1] for x in done], pa.string())],
                                             ["path", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])

    sorted_ids = conversations.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    return sorted_ids.mapInArrow(run, "path long, ends_sha256 string")

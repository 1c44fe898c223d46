"""Near-duplicate documents by SimHash fingerprints, found with a vantage-point tree.

The 64-bit fingerprints are dealt to shards by their Hamming distance to the vantage points of
a tree. A fingerprint close to the edge of a branch is also sent across it: by the
triangle inequality two fingerprints within the bit distance differ by no more than that in
their distance to any vantage point, so every pair of neighbours meets in some shard. Shards
are searched with further vantage points and yield the exact pairs. The tree is fitted on a
bounded sample of the fingerprints and grows until no leaf is expected to hold more than a shard
should, copies at the edges included; the sample shapes only the shards' sizes, not the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpointed
from shoplens.llm.components import connected_components

#: Fingerprints aimed at in one shard.
SHARD_SIZE = 1 << 14
#: Fingerprints of the sample that stand for a full shard, as long as the sample is not at its limit.
SHARD_SAMPLE = 1 << 6
#: Limits of the sample that shapes the tree: 32 MB at most, enough for a billion different fingerprints.
SAMPLE_SIZES = 1 << 15, 1 << 22
#: Fingerprints compared all with all at the leaves of a shard's own search.
LEAF_SIZE = 128


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a 64-bit integer) of every document.

    Texts are lower-cased in A to Z and cut into words at white space. A bit is set if it is set
    in over half of the XXH64 hashes (seed 42) of the text's shingles, repeats included. A text
    with fewer words than a shingle is one shingle; without words (NULL, empty, blank) it gets 0.
    """
    def fingerprint(text: bytes | None) -> int:
        from xxhash import xxh64_intdigest
        words = (text or b"").lower().split()
        if not words:
            return 0
        shingles = [b" ".join(words)] if len(words) <= shingle_words else \
            map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view(np.int64)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t.as_py()) for t in batch.column(1)], pa.int64())],
                ["doc_id", "fingerprint"])

    texts = documents.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link when their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included. Equal
    fingerprints are searched once, so copies add no work. One row comes back for each row of
    ``documents``; other columns are not read, and an empty table gives an empty result.
    """
    marked = checkpointed(fingerprints(documents, shingle_words))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(linked, F.col("fingerprint") == F.col("node")).select(
        "fingerprint", "component", "first_id")
    # A component's own fingerprint is no linked node's child, so it joins its group here.
    roots = distinct.join(linked.select("component").distinct(), F.col("fingerprint") == F.col("component")).select(
        "fingerprint", "component", "first_id")
    members = grouped.union(roots)
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    named = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` without those that are near-duplicates of one with a smaller ``doc_id``."""
    later = (near_duplicates(documents, shingle_words, max_bits).where("doc_id > component_id")
             .select("doc_id").distinct())
    return documents.join(later, "doc_id", "left_anti").select(documents.columns)


def close_pairs(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between the distinct 64-bit ``fingerprint`` values that differ in few bits.

    Of the pairs found in one shard only as many are returned as keep its groups connected.
    """
    count = distinct.count()
    sample_size = min(max(count * SHARD_SAMPLE // SHARD_SIZE, SAMPLE_SIZES[0]), SAMPLE_SIZES[1])
    one_in = max(1, -(-count // sample_size))
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(one_in)) == 0).toPandas().fingerprint
    tree = fit_tree(np.sort(sample.to_numpy(np.int64)).view(np.uint64), max(2, SHARD_SIZE // one_in), max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            rows, shards = shards_of(values, tree, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(values[rows].view(np.int64))],
                                             ["shard", "fingerprint"])

    def search(table: pa.Table) -> pa.Table:
        values = np.sort(table.column("fingerprint").to_numpy().view(np.uint64))
        roots = spanning_roots(len(values), search_shard(values, max_bits))
        child = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table({"a": values[child].view(np.int64), "b": values[roots[child]].view(np.int64)})

    dealt = distinct.mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def fit_tree(sample: np.ndarray, leaf_size: int, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vantage points, branch limits and first children of a tree that deals at most ``leaf_size`` of ``sample`` to a leaf.

    The root comes first and a node's two children follow one another; a leaf has child 0. A part
    that no limit makes smaller stays a leaf.
    """
    points, limits, children, parts = [], [], [], [sample]
    for part in parts:
        point, limit, child = 0, 0, 0
        if len(part) > leaf_size:
            # Any member will do as a vantage point; this one does not depend on the order of values.
            point = part[len(part) // 2]
            distances, limit = _split(part, point, max_bits)
            near, far = part[distances <= limit], part[distances > limit - max_bits]
            if max(len(near), len(far)) <= 0.9 * len(part):
                child = len(parts)
                parts += [near, far]
        points.append(point)
        limits.append(limit)
        children.append(child)
    return np.array(points, np.uint64), np.array(limits, np.int64), np.array(children, np.int64)


def _split(values: np.ndarray, point: np.uint64, max_bits: int) -> tuple[np.ndarray, int]:
    """Distances to ``point``, and the limit whose larger side, with the values at its edge, is smallest."""
    distances = np.bitwise_count(values ^ point).astype(np.int64)
    up_to = np.cumsum(np.bincount(distances, minlength=65))
    below_edge = np.concatenate([np.zeros(max_bits, np.int64), up_to])[:65]
    return distances, int(np.argmin(np.maximum(up_to, len(values) - below_edge)))


def shards_of(values: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray],
              max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Every shard that a value goes to, as positions in ``values`` and numbers of leaves."""
    points, limits, children = tree
    rows, nodes, done = np.arange(len(values)), np.zeros(len(values), np.int64), []
    while len(nodes):
        ends = children[nodes] == 0
        done.append((rows[ends], nodes[ends]))
        rows, nodes = rows[~ends], nodes[~ends]
        distances, limit = np.bitwise_count(values[rows] ^ points[nodes]), limits[nodes]
        near, far = distances <= limit, distances > limit - max_bits
        rows, nodes = np.concatenate([rows[near], rows[far]]), np.concatenate([children[nodes[near]], children[nodes[far]] + 1])
    return tuple(np.concatenate(x) for x in zip(*done, strict=True)) if done else (rows, nodes)


def search_shard(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions whose values differ in ``max_bits`` bits or fewer."""
    found, open_parts = [], [np.arange(len(values))]
    while open_parts:
        part = open_parts.pop()
        if len(part) > LEAF_SIZE:
            distances, limit = _split(values[part], values[part[0]], max_bits)
            near, far = part[distances <= limit], part[distances > limit - max_bits]
            if max(len(near), len(far)) <= 0.9 * len(part):
                open_parts += [near, far]
                continue
        for start in range(0, len(part), LEAF_SIZE):
            some, rest = part[start:start + LEAF_SIZE], part[start:]
            i, j = np.nonzero(np.bitwise_count(values[some][:, None] ^ values[rest]) <= max_bits)
            found.append((some[i[i < j]], rest[j[i < j]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def spanning_roots(size: int, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each of ``size`` positions, the smallest one that the pairs connect it to."""
    a, b = pairs
    roots = np.arange(size)
    while len(a):
        low = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, roots[a], low)
        np.minimum.at(roots, roots[b], low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        open_pairs = roots[a] != roots[b]
        a, b = a[open_pairs], b[open_pairs]
    return roots

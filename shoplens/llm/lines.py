"""Remove lines that repeat, exactly or nearly, across a corpus, with MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpointed
from shoplens.llm.components import connected_components
from shoplens.llm.wordbatch import byte_values, character_starts, line_spans, mixed, run_hashes, text_slices

#: Characters of a shingle.
SHINGLE = 8
#: Lines that agree in all values of a band are candidates: 99% of the pairs with a similarity of 0.8 do.
BANDS, BAND_ROWS = 8, 4
#: Different lines before it in a band that a line is compared with, besides the band's first one.
NEIGHBOURS = 8
#: Lines of a larger band are dealt to blocks of about this size, and each two blocks are compared in a task of their own.
BLOCK_LINES = 512
#: Bytes of text whose lines are signed at a time, few enough for a processor's cache.
SIGNED_BYTES = 1 << 17
#: Pairs of lines compared at a time.
PAIRS = 250
#: Different shingles counted at a time when blocks are compared.
COLUMNS = 4096
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def line_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the line and hash of every character shingle of the lines ``data[start:end]``.

    A line shorter than a shingle is one shingle. Case in A to Z does not count.
    """
    characters = np.append(character_starts(data), [len(data)] * SHINGLE)
    low, high = np.searchsorted(characters, starts), np.searchsorted(characters, ends)
    n_shingles = np.maximum(high - low - SHINGLE + 1, 1)
    owner = np.repeat(np.arange(len(starts)), n_shingles)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + low[owner]
    return owner, run_hashes(byte_values(data, fold_case=True), characters[at], np.minimum(characters[at + SHINGLE], ends[owner]))


def band_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """MinHash bands of the lines ``data[start:end]``, one row of ``BANDS`` hashes per line.

    One hash per character shingle serves a whole signature: it names a column, which keeps the
    smallest of its hashes. A column without shingles takes over the next one's value.
    """
    columns = BANDS * BAND_ROWS
    owner, hashes = line_shingles(data, starts, ends)
    lowest = np.full(len(starts) * columns, _EMPTY)
    # The number of columns is a power of two.
    np.minimum.at(lowest, owner * columns + (hashes & np.uint64(columns - 1)).astype(np.int64), mixed(hashes))
    empty = np.flatnonzero(lowest == _EMPTY)
    following = np.where(empty % columns == columns - 1, empty - columns, empty) + 1
    while len(empty):
        values = lowest[following]
        known = values != _EMPTY
        lowest[empty[known]] = mixed(values[known])
        empty, following = empty[~known], following[~known]
    lowest = lowest.reshape(-1, columns)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for row in range(BAND_ROWS):
        bands = mixed(bands + lowest[:, row::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
    return bands


def with_places(documents: DataFrame) -> DataFrame:
    """The ``text`` and the other columns, as ``row``, with a ``place`` and a ``copy`` number.

    Only rows with equal ``doc_id`` and text share both numbers. Places are in the order of ``doc_id``, NULL last.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    row = F.struct(*(f"`{c}`" for c in documents.columns if c != "text"))
    return documents.select(row.alias("row"), "text", place.alias("place"), F.xxhash64("text", F.col("doc_id").isNull()).alias("copy"))


def signed_lines(documents: DataFrame) -> DataFrame:
    """``place``, ``copy``, ``line_no`` (from 0), ``line_key`` and ``bands`` of every line that is not blank.

    Equal lines have equal keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [batch.column(c).to_numpy() for c in ("place", "copy")]
            for first, data, offsets in text_slices(batch.column("text"), SIGNED_BYTES):
                starts, ends, owner = line_spans(data, offsets)
                number = np.arange(len(owner)) - np.searchsorted(owner, owner)
                ink = np.flatnonzero((data > 32) | (data < 9))
                written = np.searchsorted(ink, starts) < np.searchsorted(ink, ends)
                starts, ends, owner, number = starts[written], ends[written], owner[written], number[written]
                bands = band_values(data, starts, ends)
                keys = run_hashes(byte_values(data, fold_case=False), starts, ends)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x[first + owner]) for x in places), pa.array(number.astype(np.int32)), pa.array(keys.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS),
                                              pa.array(bands.ravel().view(np.int64)))],
                    ["place", "copy", "line_no", "line_key", "bands"])

    return documents.select("place", "copy", "text").mapInArrow(
        run, "place long, copy long, line_no int, line_key long, bands array<long>")


def different_lines(signed: DataFrame) -> DataFrame:
    """``line_key``, the number ``n`` of copies, and the other columns of the first copy, for every different line."""
    return signed.groupBy("line_key").agg(
        F.count("*").alias("n"), F.min(F.struct("place", "copy", "line_no", "bands")).alias("x")).select(
        "line_key", "n", "x.*")


def band_neighbours(different: DataFrame) -> DataFrame:
    """``band``, ``a``, ``b``: every line of a band with the band's first line and the ``NEIGHBOURS`` before it.

    Within a band, lines are sorted by their next band, so that lines alike in more than one band
    stand side by side. All tasks together sort the rows, so a band of any size is spread over as
    many tasks as it fills. Pairs have the band 0. The first and last lines of each task stand
    with themselves, and a band with more lines than meet each other has a row without lines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = keys = np.zeros(0, np.int64)
        leader = None
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last lines before this batch stay in front of it, and copies of a line count once.
            bands, keys, old = bands[-NEIGHBOURS:], keys[-NEIGHBOURS:], min(len(keys), NEIGHBOURS)
            bands, keys = (np.append(x, batch.column(c).to_numpy()) for x, c in ((bands, "band"), (keys, "line_key")))
            other = np.append(True, (bands[1:] != bands[:-1]) | (keys[1:] != keys[:-1]))
            bands, keys = bands[other], keys[other]
            row = np.arange(len(keys))
            begins = np.maximum.accumulate(np.where(np.append(True, bands[1:] != bands[:-1]), row, 0))
            leaders = np.where((begins == 0) & (old > 0), keys[0] if leader is None else leader, keys[begins])
            a, b = [leaders[old:]], [keys[old:]]
            for step in range(1, NEIGHBOURS + 1):
                later = row[max(old, step):]
                later = later[bands[later] == bands[later - step]]
                a.append(keys[later - step])
                b.append(keys[later])
            # ``later`` now has the lines with the most others before them.
            crowded = np.unique(bands[later[keys[later - NEIGHBOURS] != leaders[later]]])
            a, b = np.concatenate(a), np.concatenate(b)
            differ, edge = a != b, [] if old else [0]
            none = np.zeros(len(crowded), np.int64)
            without = np.arange(differ.sum() + len(edge) + len(crowded)) >= differ.sum() + len(edge)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(differ.sum(), np.int64), bands[edge], crowded]), pa.int64()),
                 pa.array(np.concatenate([a[differ], keys[edge], none]), pa.int64(), mask=without),
                 pa.array(np.concatenate([b[differ], keys[edge], none]), pa.int64(), mask=without)], ["band", "a", "b"])
            leader = leaders[-1]
        if len(keys):
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (bands[-1], keys[-1], keys[-1])],
                                             ["band", "a", "b"])

    banded = different.select("line_key", "bands", F.posexplode("bands").alias("i", "band")).select(
        "band", F.expr("bands[(i + 1) % size(bands)]").alias("following"), "line_key")
    order = ["band", "following", "line_key"]
    return (banded.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(run, "band long, a long, b long").distinct())


def candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Distinct ``a``, ``b`` of ``band_neighbours``, with the first and last lines of its tasks linked across tasks."""
    edges = neighbours.where("a = b").select("band", "a")
    across = (edges.join(edges.groupBy("band").agg(F.min("a").alias("b")), "band").where("a > b").select("b", "a"))
    return neighbours.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).union(
        across).distinct()


def texts_of(documents: DataFrame, different: DataFrame, pairs: DataFrame) -> DataFrame:
    """``line_key`` and ``line`` of every line in ``pairs``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct()
    by_document = (different.select("place", "copy", "line_no", "line_key").join(wanted, "line_key")
                   .groupBy("place", "copy").agg(F.collect_list(F.struct("line_no", "line_key")).alias("wanted")))
    lines = documents.select("place", "copy", F.split("text", "\n").alias("lines")).join(by_document, ["place", "copy"]).select(
        F.explode(F.expr("transform(wanted, w -> struct(w.line_key, lines[w.line_no] as line))")).alias("x"))
    return lines.select("x.*").dropDuplicates(["line_key"])


def similarities(first: list[str], second: list[str]) -> np.ndarray:
    """The Jaccard similarity of the shingles of each line of ``first`` and the one of ``second`` at the same place."""
    bits = np.uint64(64 - len(first).bit_length())
    sides = []
    for lines in (first, second):
        coded = [line.lower().encode() for line in lines]
        ends = np.cumsum([len(line) for line in coded])
        owner, hashes = line_shingles(np.frombuffer(b"".join(coded), np.uint8), np.append(0, ends[:-1]), ends)
        # The pair's number stands in the highest bits, so that all pairs are compared in one go.
        values = np.sort(owner.astype(np.uint64) << bits | hashes >> (np.uint64(64) - bits))
        sides.append(values[np.append(True, values[1:] != values[:-1])])
    values = np.sort(np.concatenate(sides))
    common = np.bincount((values[1:][values[1:] == values[:-1]] >> bits).astype(np.int64), minlength=len(first))
    return common / (np.bincount((values >> bits).astype(np.int64), minlength=len(first)) - common)


def similar_pairs(lines: DataFrame, pairs: DataFrame, min_similarity: float) -> DataFrame:
    """The ``pairs`` whose lines' sets of character shingles have this Jaccard similarity at least."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAIRS):
                part = batch.slice(start, PAIRS)
                keep = similarities(*(part.column(c).to_pylist() for c in ("first", "second"))) >= min_similarity
                yield part.select(["a", "b"]).filter(pa.array(keep))

    first = lines.select(F.col("line_key").alias("a"), F.col("line").alias("first"))
    second = lines.select(F.col("line_key").alias("b"), F.col("line").alias("second"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second").mapInArrow(run, "a long, b long")


def similar_blocks(lines: list[str], blocks: np.ndarray, min_similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of two similar lines, one in the lowest and one in the highest of ``blocks``, for all that there are.

    Lines are compared as rows of a table with a column for each shingle that several of them hold.
    """
    coded = [line.lower().encode() for line in lines]
    ends = np.cumsum([len(line) for line in coded])
    owner, hashes = line_shingles(np.frombuffer(b"".join(coded), np.uint8), np.append(0, ends[:-1]), ends)
    names, column = np.unique(hashes, return_inverse=True)
    column, owner = np.divmod(np.unique(column * len(lines) + owner), len(lines))
    sizes = np.bincount(owner, minlength=len(lines))
    shared = np.bincount(column, minlength=len(names)) > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    low, high = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
    common = np.zeros((len(low), len(high)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        table = np.zeros((len(lines), COLUMNS), np.float32)
        table[owner[part], column[part] - first] = 1
        common += table[low] @ table[high].T
    a, b = np.nonzero(common >= min_similarity * (sizes[low][:, None] + sizes[high] - common.astype(float)))
    a, b = low[a], high[b]
    return a[a != b], b[a != b]


def links_in_large_bands(different: DataFrame, lines: DataFrame, neighbours: DataFrame, linked: DataFrame,
                         min_similarity: float) -> DataFrame:
    """``a``, ``b``: components of ``linked`` with similar lines in a band whose lines did not all meet as neighbours.

    Only bands with several components are looked at, and there every line is compared with every
    other one. A line that is not in ``linked`` is a component of its own.
    """
    large = checkpointed(neighbours.where("a is null or a = b").select("band").distinct())
    members = different.select("line_key", F.explode("bands").alias("band")).join(large, "band", "left_semi")
    placed = checkpointed(members.join(linked, F.col("line_key") == F.col("node"), "left").select(
        "band", "line_key", F.coalesce("component", "line_key").alias("component")))
    divided = (placed.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
               .where("x != y").select("band", F.ceil(F.col("n") / BLOCK_LINES).alias("blocks")))
    dealt = placed.join(divided, "band").withColumn("block", F.pmod(F.xxhash64("line_key"), "blocks")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.join(lines, "line_key").select(
        "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "component", "line")

    def run(group: pa.Table) -> pa.Table:
        blocks, component = group.column("block").to_numpy(), group.column("component").to_numpy()
        a, b = similar_blocks(group.column("line").to_pylist(), blocks, min_similarity)
        links = np.unique(np.column_stack([component[a], component[b]])[component[a] != component[b]], axis=0)
        return pa.table({"a": pa.array(links[:, 0], pa.int64()), "b": pa.array(links[:, 1], pa.int64())})

    return dealt.groupBy("band", "low", "high").applyInArrow(run, "a long, b long").distinct()


def similar_groups(documents: DataFrame, different: DataFrame, min_similarity: float) -> DataFrame:
    """``node`` and ``component`` of the lines linked by similarity to another line of one of their bands.

    Neighbours in a band are compared first, which connects most groups of similar lines, however
    large. Then the lines of larger bands that are still apart are compared with each other, so
    no link within a band is missed.
    """
    neighbours = checkpointed(band_neighbours(different))
    pairs = checkpointed(candidate_pairs(neighbours))
    lines = checkpointed(texts_of(documents, different, pairs))
    linked = connected_components(similar_pairs(lines, pairs, min_similarity))
    more = checkpointed(links_in_large_bands(different, lines, neighbours, linked, min_similarity))
    return linked if more.isEmpty() else connected_components(linked.union(more))


def deduplicate_lines(documents: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``text``, ``n_lines`` and ``n_removed`` of every document, and its other columns as a struct ``row``.

    Lines are alike if they are equal or their sets of eight-character shingles have a Jaccard
    similarity of ``min_similarity`` or more; of all lines that such links connect, only the
    first one of the document with the smallest ``doc_id`` stays. Blank lines always stay. A
    NULL text stays NULL and has no lines. Documents whose lines all go keep their row with an
    empty text.

    Rows with the same ``doc_id`` and text count as one document, and each gets its result. Other rows may share a
    ``doc_id`` too; the order between them is fixed but arbitrary. Documents without one come last.
    """
    documents = with_places(documents)
    signed = checkpointed(signed_lines(documents))
    # Copies of a line count once from here on, however many there are.
    different = checkpointed(different_lines(signed))
    linked = similar_groups(documents, different, min_similarity)
    named = checkpointed(different.join(linked, F.col("line_key") == F.col("node"), "left").select(
        "line_key", "n", F.struct("place", "copy").alias("first"), F.coalesce("component", "line_key").alias("component")))
    repeated = named.groupBy("component").agg(F.sum("n").alias("n"), F.min("first").alias("first")).where("n > 1")
    members = named.select("line_key", "component").join(repeated, "component").select("line_key", "component", "first")
    # Repeated rows report their lines more than once, but as a set.
    marks = (signed.select("place", "copy", "line_no", "line_key").join(members, "line_key")
             .groupBy("place", "copy").agg(F.collect_set(F.struct(
                 "line_no", F.when(F.struct("place", "copy") == F.col("first"), F.col("component")).alias("first_of"))).alias("marks")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_removed = [], [], []
            for text, marks in zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist(), strict=True):
                lines, gone, seen = [] if text is None else text.split("\n"), set(), set()
                for mark in sorted(marks or [], key=lambda m: m["line_no"]):
                    if mark["first_of"] is None or mark["first_of"] in seen:
                        gone.add(mark["line_no"])
                    seen.add(mark["first_of"])
                texts.append(text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone))
                n_lines.append(len(lines))
                n_removed.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                 pa.array(n_removed, pa.int64())], ["row", "text", "n_lines", "n_removed"])

    return documents.join(marks, ["place", "copy"], "left").select("row", "text", "marks").mapInArrow(
        run, f"row {documents.schema['row'].dataType.simpleString()}, text string, n_lines long, n_removed long")

"""Pack tokenised documents into training sequences of a fixed length.

Documents are packed by their lengths alone. The number of pieces of each length is a table no
longer than a sequence, whatever the corpus holds, so the driver can plan with it; the pieces
themselves are ranked within their length and find their place in the plan in parallel.
"""

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpointed

#: Words whose tokens a worker remembers at most.
REMEMBERED_WORDS = 1 << 20
#: Words encoded in one text.
WORDS_AT_ONCE = 1000


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> Callable[[list[list[bytes]]], dict[bytes, bytes]]:
    """A function from texts, as lists of words, to the tokens of their words.

    A Python worker keeps it, with the words it has met, from one task to the next. Once half of the
    memory is full, only words that turn up again are carried over, so frequent ones stay.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    known: dict[bytes, bytes] = {}
    older: dict[bytes, bytes] = {}

    def tokens_of(texts: list[list[bytes]]) -> dict[bytes, bytes]:
        nonlocal known, older
        if len(known) > REMEMBERED_WORDS // 2:
            known, older = {}, known
        met = set().union(*texts).difference(known)
        known.update((word, older[word]) for word in met.intersection(older))
        # Words of letters alone are mostly one pre-token each, which makes them cheap to tell apart.
        plain, other = [], []
        for word in met.difference(older):
            text = word.decode()
            (plain if text.isalpha() else other).append(text)
        for words in (plain, other):
            for i in range(0, len(words), WORDS_AT_ONCE):
                part = words[i:i + WORDS_AT_ONCE]
                known.update(zip((word.encode() for word in part), encoded_words(tokenizer, part, words is plain), strict=True))
        return known

    return tokens_of


def encoded_words(tokenizer: "Tokenizer", words: list[str], plain: bool) -> list[bytes]:
    """The tokens of each word, from encoding all of them in one text; each ``plain`` word has one pre-token at least."""
    found = tokenizer.encode(" ".join(words), add_special_tokens=False)
    pretoken = np.array(found.word_ids)
    cuts = np.flatnonzero(np.append(True, pretoken[1:] != pretoken[:-1]))
    if not plain or len(cuts) != len(words):
        begins = np.cumsum([0] + [len(word) + 1 for word in words[:-1]])
        cuts = np.searchsorted(np.array(found.offsets)[:, 0], begins)
    tokens = np.array(found.ids, "<u4").tobytes()
    ends = [*(4 * cuts[1:]).tolist(), len(tokens)]
    return [tokens[a:b] for a, b in zip((4 * cuts).tolist(), ends, strict=True)]


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every piece of every document.

    A document is the tokens of its text (NULL: none) and ``end_id``. One longer than
    ``capacity`` is cut into pieces of that length; the last may be shorter. ``ids`` holds the
    piece's tokens as little-endian unsigned 32-bit integers. ``tokenizer`` is a file of the
    ``tokenizers`` library whose tokens do not cross white space.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = word_encoder(definition)
        for batch in batches:
            for start in range(0, len(batch), 256):
                ids, texts = batch.column(0)[start:start + 256].to_pylist(), batch.column(1)[start:start + 256].to_pylist()
                texts = [(text or b"").split() for text in texts]
                known = tokens_of(texts)
                rows = []
                for doc_id, words in zip(ids, texts, strict=True):
                    tokens = b"".join([*map(known.__getitem__, words), end])
                    rows += [(doc_id, at // (4 * capacity), at // 4, tokens[at:at + 4 * capacity])
                             for at in range(0, len(tokens), 4 * capacity)]
                doc_ids, pieces, starts, tokens = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in tokens], pa.int64()), pa.array(tokens, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    texts = documents.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class Plan(NamedTuple):
    """Places for pieces: of those with ``length``, the ``count`` from rank ``first`` on go to
    consecutive sequences from ``sequence`` on, each at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    count: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_sequences(counts: np.ndarray, capacity: int) -> Plan:
    """Place ``counts[n]`` pieces of each length n in few sequences of ``capacity``.

    Lengths are indexed by what they leave free: first come single pieces, pairs and triples
    that fill a sequence exactly, as often as the numbers still available allow, the longest
    piece first. The rest is placed longest first, each piece where it leaves the least room.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[:len(counts)] = counts
    patterns: list[tuple[tuple[int, ...], int]] = [((capacity,), int(left[capacity]))]
    left[capacity] = 0
    for longest in range(capacity - 1, 0, -1):
        gap = capacity - longest
        while left[longest]:
            if gap <= longest and _times(left, (longest, gap)):
                found = (longest, gap)
            else:
                middle = np.arange(min(gap - 1, longest), (gap - 1) // 2, -1)
                fits = middle[(left[middle] > 0) & (left[gap - middle] > 0)]
                # A length that a triple holds twice may be there only once; that strikes out two choices at most.
                fits = [m for m in fits[:3] if _times(left, (longest, m, gap - m))]
                if not fits:
                    break
                found = (longest, int(fits[0]), int(gap - fits[0]))
            times = _times(left, found)
            for length in found:
                left[length] -= times
            patterns.append((found, times))
    patterns += _best_fit(left, capacity)

    rows, ranks, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths if times else ():
            rows.append((length, ranks[length], times, sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Plan(*table.T)


def _times(left: np.ndarray, lengths: tuple[int, ...]) -> int:
    """How often a combination can be taken from what is left."""
    return min(int(left[n]) // lengths.count(n) for n in lengths)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing; sequences with equal content are kept as one entry with a number."""
    by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    open_gap = np.zeros(capacity + 1, bool)

    def put(content: tuple[int, ...], gap: int, times: int) -> None:
        by_gap[gap].append((content, times))
        open_gap[gap] = True

    for length in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[length])
        while todo:
            gap = length + int(open_gap[length:].argmax())
            if not open_gap[gap]:
                fill = capacity // length
                if todo >= fill:
                    put((length,) * fill, capacity - fill * length, todo // fill)
                if todo % fill:
                    put((length,) * (todo % fill), capacity - todo % fill * length, 1)
                break
            content, times = by_gap[gap].pop()
            fill = min(gap // length, todo)
            taken = min(times, todo // fill)
            if times > taken:
                by_gap[gap].append((content, times - taken))
            open_gap[gap] = bool(by_gap[gap])
            put(content + (length,) * fill, gap - fill * length, taken)
            todo -= fill * taken
    return [entry for entries in by_gap.values() for entry in entries]


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the ``offset`` of each piece there.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``; other columns are
    kept. Sequences are filled from 0 without gaps. An empty table gives an empty result.
    """
    pieces = checkpointed(pieces)
    counts = pieces.groupBy("length").count().toPandas()
    available = np.zeros(capacity + 1, np.int64)
    available[counts.length.to_numpy(int)] = counts["count"].to_numpy(int)
    plan = plan_sequences(available, capacity)

    # Frequent lengths are ranked in parts, each part after those before it.
    parts = max(1, int(available.sum()) // 100_000)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = dealt.groupBy("length", "part").count().select(
        "length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    # Written first, so that no Python worker waits on a sort that may have to spill.
    ranked = checkpointed(dealt.withColumn("place", place).join(before, ["length", "part"]).withColumn(
        "rank", F.col("before") + F.col("place") - 1).select(*pieces.columns, "rank"))

    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = plan.length.astype(np.uint64) << np.uint64(48) | plan.first.astype(np.uint64)
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.uint64) for c in ("length", "rank"))
            row = np.searchsorted(order, length << np.uint64(48) | rank, "right") - 1
            sequence = plan.sequence[row] + rank.astype(np.int64) - plan.first[row]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in columns]
                                             + [pa.array(sequence), pa.array(plan.offset[row])],
                                             [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")

"""Find benchmark passages in documents, also with some characters changed."""

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shoplens.checkpoints import checkpointed
from shoplens.llm.wordbatch import byte_values, character_starts, run_hashes, text_slices

#: Characters of a q-gram, for passages from these lengths on. Shorter q-grams leave short passages their full edit
#: budget; long ones occur less often by chance.
GRAM_SIZES = {95: 8, 5: 5, 4: 4, 3: 3, 2: 2, 1: 1}
#: Passages shorter than this are searched without edits and as whole words, since their variants occur in clean text.
WHOLE_WORDS_BELOW = 25
#: Characters of benchmark passages searched for in one pass over the documents.
BLOCK_CHARACTERS = 4_000_000


class Passages(NamedTuple):
    """The q-grams of some benchmark passages, sorted by hash."""

    size: int                # characters of a q-gram
    ids: list
    texts: list[np.ndarray]  # characters
    edits: np.ndarray        # edit budget of each passage
    needed: np.ndarray       # q-grams it shares with any text within that budget
    grams: np.ndarray
    passage: np.ndarray
    position: np.ndarray
    number: np.ndarray       # of each q-gram, counted through all passages
    owner: np.ndarray        # passage by that number
    seen: np.ndarray         # by the lowest bits of a hash, whether any q-gram has them


def _plain(text: str) -> str:
    """Lower case in A to Z, and a space for every white-space character."""
    return "".join(" " if c in "\t\n\r\x0b\x0c" else c.lower() if "A" <= c <= "Z" else c for c in text)


def _grams(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where characters begin, and a hash of the ``size`` characters at each but the last ones."""
    data = np.where((data >= 9) & (data <= 13), np.uint8(32), data)
    starts = np.append(character_starts(data), len(data))
    return starts[:-1], run_hashes(byte_values(data, fold_case=True), starts[:-size], starts[size:]) if len(starts) > size \
        else np.zeros(0, np.uint64)


def index_by_length(rows: list[tuple], max_error: float) -> list[Passages]:
    """Index ``rows`` of (item_id, text), one index for each size of q-grams in use."""
    groups: dict[int, list[tuple]] = {}
    for row in rows:
        size = next((size for least, size in GRAM_SIZES.items() if len(row[1]) >= least), 0)
        groups.setdefault(size, []).append(row)
    return [index_passages(group, max_error, size) for size, group in groups.items() if size]


def index_passages(rows: list[tuple], max_error: float, size: int) -> Passages:
    """Index ``rows`` of (item_id, text) by q-grams of ``size`` characters."""
    ids, texts, edits, needed, parts = [], [], [], [], []
    for item_id, text in rows:
        grams = _grams(np.frombuffer(text.encode(), np.uint8), size)[1]
        budget = int(max_error * len(text)) if len(text) >= WHOLE_WORDS_BELOW else 0
        parts.append((grams, np.full(len(grams), len(ids)), np.arange(len(grams))))
        ids.append(item_id)
        texts.append(np.array([ord(c) for c in _plain(text)], np.uint32))
        edits.append(budget)
        needed.append(max(1, len(grams) - size * budget))
    grams, passage, position = map(np.concatenate, zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64),) * 3
    order = np.argsort(grams)
    seen = np.zeros(1 << max(16, int(np.ceil(np.log2(32 * len(grams) + 1)))), bool)
    seen[grams & np.uint64(len(seen) - 1)] = True
    return Passages(size, ids, texts, np.array(edits, np.int64), np.array(needed, np.int64), grams[order],
                    passage[order].astype(np.int64), position[order].astype(np.int64), order, passage.astype(np.int64), seen)


def find_regions(data: np.ndarray, offsets: np.ndarray, passages: Passages) -> list[tuple[int, int, int, int]]:
    """Text, passage, place and edits of the passages found in texts; the best place for each pair.

    A passage occurs with its edit budget only where enough of its q-grams lie on nearby
    diagonals (position in the text minus position in the passage). Diagonals are counted in
    bands that overlap by half, so that a region within the budget lies in one band whole.
    """
    starts, grams = _grams(data, passages.size)
    if not len(grams) or not passages.ids:
        return []
    at = np.flatnonzero(passages.seen[grams & np.uint64(len(passages.seen) - 1)])
    low, high = (np.searchsorted(passages.grams, grams[at], side) for side in ("left", "right"))
    times = high - low
    entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    at, passage = np.repeat(at, times), passages.passage[entry]
    width = passages.edits[passage] + 1
    band = (at - passages.position[entry] + len(starts)) // width
    # A q-gram of the passage counts once in a band, however often repetitive text holds it.
    keys = np.concatenate([band, band - 1]) << 32 | np.tile(passages.number[entry], 2)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    band, passage = keys >> 32, passages.owner[keys & (1 << 32) - 1]
    first = np.flatnonzero(np.append(True, (band[1:] != band[:-1]) | (passage[1:] != passage[:-1]))[:len(keys)])
    counts = np.diff(np.append(first, len(keys)))
    passage, band = passage[first], band[first]
    enough = np.flatnonzero(counts >= passages.needed[passage])
    enough = enough[np.argsort(-counts[enough], kind="stable")]
    passage, band = passage[enough], band[enough]

    best: dict[tuple[int, int], tuple[int, int]] = {}
    bounds = np.searchsorted(starts, offsets)
    for p, b in zip(passage.tolist(), band.tolist(), strict=True):
        edits, size = int(passages.edits[p]), len(passages.texts[p])
        diagonal = b * (edits + 1) - len(starts)
        begin, end = diagonal - edits, diagonal + 2 * (edits + 1) + size + edits
        middle = min(max(0, diagonal + size // 2), len(starts) - 1)
        text = int(np.searchsorted(bounds, middle, "right")) - 1
        if best.get((text, p), (1,))[0] == 0:
            continue
        begin, end = max(begin, int(bounds[text])), min(end, int(bounds[text + 1]))
        stop = starts[end] if end < len(starts) else len(data)
        region = np.array([ord(c) for c in _plain(bytes(data[starts[begin]:stop]).decode())], np.uint32)
        if size < WHOLE_WORDS_BELOW:
            before = bytes(data[starts[max(begin - 1, int(bounds[text]))]:starts[begin]]).decode()
            if not _holds_words(before, region, passages.texts[p]):
                continue
        found = align(passages.texts[p], region, diagonal - begin - edits, 2 * (edits + 1) + 2 * edits)
        if found <= edits and found < best.get((text, p), (edits + 1,))[0]:
            best[text, p] = (found, begin - int(bounds[text]))
    return [(text, p, place, found) for (text, p), (found, place) in best.items()]


def _holds_words(before: str, region: np.ndarray, passage: np.ndarray) -> bool:
    """Whether ``region``, which follows ``before``, holds the passage with no letter or digit next to it."""
    text, wanted = (before + "".join(map(chr, region))), "".join(map(chr, passage))
    return re.search(rf"(?<!\w){re.escape(wanted)}(?!\w)", text) is not None


def align(passage: np.ndarray, region: np.ndarray, first: int, width: int) -> int:
    """Fewest edits that turn ``passage`` into a part of ``region``, on ``width`` diagonals from ``first`` on."""
    far = len(passage) + 1
    diagonals = first + np.arange(width + 1)
    steps = np.arange(width + 1)
    padded = np.full(len(passage) + len(region) + 2 * width + abs(first) + 2, 0xFFFFFFFF, np.uint32)
    shift = width + abs(first)
    padded[shift:shift + len(region)] = region
    # cost[d]: the passage's characters so far against the region up to the same place on diagonal d.
    cost = np.where((diagonals >= 0) & (diagonals <= len(region)), 0, far)
    for row, character in enumerate(passage):
        column = diagonals + row
        same = padded[column + shift] == character
        new = np.minimum(cost + ~same, np.append(cost[1:], far) + 1)
        new = np.where((column + 1 >= 0) & (column < len(region)), new, far)
        cost = np.minimum.accumulate(new - steps) + steps
    return int(cost.min())


def find_passages(documents: DataFrame, benchmark: DataFrame, max_error: float = 0.1) -> DataFrame:
    """``doc_id``, ``item_id``, ``place`` and ``edits`` of every benchmark passage found in a document.

    A passage is found where it turns into a part of the text by edits (a character changed, added
    or left out) of at most ``max_error`` of its length; case in A to Z and the kind of white
    space do not count. Passages under 25 characters are found as whole words without edits, since
    variants of them occur in clean text. ``place`` is near the first character; a pair is returned
    once, with its best place. NULL and empty texts hold nothing and are found nowhere.
    ``benchmark`` (item_id, text) is taken in blocks of bounded size. If there are several, each is searched for
    and its result written before the next is read, so memory does not grow with the benchmark.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARACTERS
    results = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        indexes = [tuple(index) for index in index_by_length([tuple(r) for r in rows], max_error)]
        sent = documents.sparkSession.sparkContext.broadcast(indexes)
        found = _search(documents, sent, benchmark.schema["item_id"])
        if blocks > 1:
            found = checkpointed(found)
            sent.destroy()
        results.append(found)
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _search(documents: DataFrame, sent: Broadcast, item_id: StructField) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The indexes travel as plain tuples, which workers can read without this package.
        indexes = [Passages(*index) for index in sent.value]
        for batch in batches:
            for (first, data, offsets), passages in itertools.product(text_slices(batch.column(1)), indexes):
                found = find_regions(data, offsets, passages)
                if found:
                    text, passage, place, edits = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([first + t for t in text])), pa.array([passages.ids[p] for p in passage]),
                         pa.array(place, pa.int64()), pa.array(edits, pa.int64())], ["doc_id", "item_id", "place", "edits"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, item_id {item_id.dataType.simpleString()}, place long, edits long")

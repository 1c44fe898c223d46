"""Find stretches of words that repeat back to back, and keep only their first period.

Such a run ends with a square: the same words twice, followed by a word that breaks the repetition.
In a suffix array both halves of that square stand in one interval whose common prefix is exactly
one period long, in two parts of it. So each interval is searched once, from its smaller part, for
suffixes that have a partner one period away in the other part.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.wordbatch import Words, run_hashes, word_slices

#: A run has at least so many periods and so many words.
MIN_PERIODS, MIN_WORDS = 4, 6
#: Pairs of suffixes tested at a time.
PAIRS = 1 << 21


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of each text and the ``text`` without their repetitions.

    Words are parted by spaces and control characters from tab to carriage return. A run is a stretch
    of words in which each equals the one a ``period`` before, for the smallest such period, that cannot be
    extended and has at least 4 periods and 6 words. ``runs`` holds ``start`` (number of its first word,
    from 0), ``length`` and ``period``, by start and then period; runs may overlap. ``text`` joins by
    one space the words that no run repeats, that is those outside of runs or only in their first periods.

    NULL texts count as empty. Repeated rows, and rows with a NULL or repeated ``doc_id``, each give a row;
    other columns are ignored. A text is searched as a whole, which takes some 200 bytes of memory for each word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for words in word_slices(batch.column("text")):
                size = len(words.offsets) - 1
                texts = [text.split() for text in
                         (words.data[a:b].tobytes() for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True))]
                runs = [[] for _ in texts]
                which = texts_with_repeats(words)
                for text, found in zip(which, runs_of([texts[i] for i in which]), strict=True):
                    runs[text] = [dict(zip(("start", "length", "period"), x, strict=True)) for x in found]
                    texts[text] = without_repetitions(texts[text], found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[words.first:words.first + size], pa.array(runs, kind),
                     pa.array([b" ".join(text) for text in texts], pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def texts_with_repeats(words: Words) -> np.ndarray:
    """The texts in which some words recur that are one fewer than the shortest run has. Others have no run."""
    size = MIN_WORDS - 1
    first = words.windows(size)
    text = words.text_of_word()[first]
    keys = run_hashes(words.hashes, first, first + size) + text.astype(np.uint64)
    order = np.argsort(keys)
    same = (keys[order[1:]] == keys[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return np.unique(text[order[1:][same]])


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of every run of each text, by start and then period."""
    codes, begins = [], [0]
    for text in texts:
        # Equal words of different texts get different codes, so that no repetition crosses texts.
        numbers: dict[bytes, int] = {}
        codes += [numbers.setdefault(word, begins[-1] + len(numbers)) for word in text]
        begins.append(len(codes))
    if not codes:
        return [[] for _ in texts]
    ranks = prefix_ranks(np.array(codes, np.int32))
    start, period = branching_squares(ranks)
    end = start + 2 * period
    start = start - common_suffix(ranks, start, start + period)
    long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The same stretch is found once for every multiple of its smallest period.
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[new], end[new], period[new]
    owner = np.searchsorted(begins, start, "right") - 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for text, a, b, p in zip(owner.tolist(), start.tolist(), end.tolist(), period.tolist(), strict=True):
        runs[text].append((a - begins[text], b - a, p))
    return [sorted(found, key=lambda x: (x[0], x[2])) for found in runs]


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    repeats = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeats[start + period] += 1
        repeats[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]


def prefix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until all differ; equal prefixes share a rank.

    A rank is the number of suffixes before the first one with that prefix, so the last ranks
    are the inverse of the suffix array. Each step sorts only suffixes that still share a rank.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    new = np.append(True, codes[order[1:]] != codes[order[:-1]])
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, size = [rank], 1
    while True:
        tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(tied):
            return ranks
        after = np.zeros(len(tied), np.int64)
        inside = tied + size < n
        after[inside] = rank[tied[inside] + size] + 1
        key = rank[tied].astype(np.int64) << 32 | after
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        at = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.append(True, key[1:] >> 32 != key[:-1] >> 32), at, 0))
        same = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), at, 0))
        rank = rank.copy()
        rank[tied] = (key >> 32) + same - group
        ranks.append(rank)
        size *= 2


def common_prefix(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the different suffixes ``a`` and ``b`` have in common at their start."""
    n, length = len(ranks[0]), np.zeros(len(a), np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) + length < n)
        equal = inside[ranks[step][(a + length)[inside]] == ranks[step][(b + length)[inside]]]
        length[equal] += 1 << step
    return length


def common_suffix(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words before the places ``a`` are equal to those before the later places ``b``."""
    length = np.zeros(len(a), np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        back = length + (1 << step)
        inside = np.flatnonzero(a >= back)
        equal = inside[ranks[step][(a - back)[inside]] == ranks[step][(b - back)[inside]]]
        length[equal] += 1 << step
    return length


def branching_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose next word breaks the repetition."""
    rank = ranks[-1]
    n = len(rank)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    depth = np.full(n + 1, -1)
    depth[1:n] = common_prefix(ranks, suffixes[:-1], suffixes[1:])
    low, high = interval_bounds(depth)
    split = np.flatnonzero(depth > 0)
    low, high, depth = low[split], high[split], depth[split]
    left = split - low <= high - split
    first, size = np.where(left, low, split), np.where(left, split - low, high - split)
    other = np.where(left, split, low), np.where(left, high, split)
    found = [(np.zeros(0, np.int64),) * 2]
    total = np.append(0, np.cumsum(size))
    begin = 0
    while begin < len(split):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + PAIRS, "right")) - 1)
        of = np.repeat(np.arange(begin, end), size[begin:end])
        suffix = suffixes[first[of] + np.arange(len(of)) - (total[of] - total[begin])]
        for partner in (suffix + depth[of], suffix - depth[of]):
            inside = np.flatnonzero((partner >= 0) & (partner < n))
            at = rank[partner[inside]]
            hit = inside[(at >= other[0][of[inside]]) & (at < other[1][of[inside]])]
            found.append((np.minimum(suffix[hit], partner[hit]), depth[of[hit]]))
        begin = end
    start, period = (np.concatenate(x) for x in zip(*found, strict=True))
    return start, period


def interval_bounds(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the suffix array, the largest interval around it that shares its common prefix.

    Of places with equal depth in one interval, the bounds of the first end before the next, so that every
    two suffixes are parted by one place only.
    """
    low, high = [0] * len(depth), [len(depth) - 1] * len(depth)
    values, open_places = depth.tolist(), [0]
    for place in range(1, len(values)):
        value = values[place]
        while len(open_places) > 1 and values[open_places[-1]] >= value:
            high[open_places.pop()] = place
        low[place] = open_places[-1]
        open_places.append(place)
    return np.array(low), np.array(high)

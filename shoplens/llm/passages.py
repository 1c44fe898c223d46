"""Remove long passages that repeat across documents."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpointed
from shoplens.llm.buckets import bucketed
from shoplens.llm.wordbatch import Words, run_hashes, word_slices

#: Words of the short runs that mark a window.
MARK_WORDS = 8


def window_marks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window of ``size`` words, and the window's mark.

    The mark is the smallest hash of the window's runs of ``MARK_WORDS`` words. Equal windows
    have equal marks, and neighbouring windows mostly share theirs.
    """
    first = words.windows(size)
    if not len(first):
        return first, np.zeros(0, np.uint64)
    at = np.arange(len(words.hashes) - MARK_WORDS + 1)
    lowest, width, want = run_hashes(words.hashes, at, at + MARK_WORDS), 1, size - MARK_WORDS + 1
    while width < want:
        step = min(width, want - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return first, lowest[first]


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of every document.

    Words are parted by white space. A word is removed if it lies in a run of ``window`` words
    that also occurs in a document with a smaller ``doc_id``, as the documents came; so the first
    document with a passage keeps it. ``kept_sha256`` is the SHA-256 of the kept words with one
    space between. A NULL text has no words.

    Most windows are unique. To find those that are not without moving them all, each document
    first reports its few distinct window marks; only windows whose mark occurs in another text
    are then compared by their own hashes. A document that repeats another one as a whole is
    settled by a hash of all its words.

    Documents without a ``doc_id`` come last. None of the rows that share a ``doc_id`` is earlier than another, so
    they only lose what a smaller one holds.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("place")
    rows = documents.select("doc_id", place, F.xxhash64("doc_id", "text").alias("row"), "text")
    with bucketed(rows, "row", total) as texts:
        marks = checkpointed(texts.mapInArrow(lambda x: _report_marks(x, window), "row long, place long, content long, mark long"))
        shared = marks.groupBy("mark").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b")
        contents = marks.select("row", "place", "content").distinct()
        firsts = contents.groupBy("content").agg(F.min("place").alias("first"))
        contents = contents.join(firsts, "content").select("row", (F.col("place") > F.col("first")).alias("is_copy"))
        asked = (marks.join(shared.select("mark"), "mark").join(contents.where("not is_copy"), "row", "left_semi")
                 .groupBy("row").agg(F.collect_set("mark").alias("marks")))
        windows = checkpointed(texts.join(asked, "row").mapInArrow(
            lambda x: _marked_windows(x, window), "row long, place long, start int, hash long"))
        earliest = windows.groupBy("hash").agg(F.min("place").alias("first"))
        repeated = (windows.join(earliest, "hash").where("place > first")
                    .groupBy("row").agg(F.collect_list("start").alias("starts")))
        return checkpointed(texts.join(repeated, "row", "left").join(contents.where("is_copy"), "row", "left").mapInArrow(
            lambda x: _kept_words(x, window), "doc_id long, n_words long, n_removed long, kept_sha256 string"))


def _report_marks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, places = (batch.column(c).to_numpy() for c in ("row", "place"))
        for words in word_slices(batch.column("text")):
            first, marks = window_marks(words, window)
            owner = words.text_of_word()[first]
            content = run_hashes(words.hashes, words.bounds[:-1], words.bounds[1:]).view(np.int64)
            new = np.append(True, (marks[1:] != marks[:-1]) | (owner[1:] != owner[:-1]))[:len(marks)]
            owner, marks = owner[new], marks[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[words.first + owner]), pa.array(places[words.first + owner]), pa.array(content[owner]),
                 pa.array(marks.view(np.int64))], ["row", "place", "content", "mark"])


def _marked_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, places = (batch.column(c).to_numpy() for c in ("row", "place"))
        asked, asked_from = batch.column("marks"), 0
        for words in word_slices(batch.column("text")):
            first, marks = window_marks(words, window)
            owner = words.text_of_word()[first]
            wanted = asked.slice(words.first, len(words.bounds) - 1)
            # Marks wanted in another document of the batch do no harm: their windows are compared all the same.
            chosen = np.isin(marks.view(np.int64), wanted.flatten().to_numpy(zero_copy_only=False))
            first, owner = first[chosen], owner[chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[words.first + owner]), pa.array(places[words.first + owner]), pa.array((first - words.bounds[owner]).astype(np.int32)),
                 pa.array(run_hashes(words.hashes, first, first + window).view(np.int64))], ["row", "place", "start", "hash"])


def _kept_words(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, gone, digests = [], [], []
        columns = (batch.column(c) for c in ("text", "starts", "is_copy"))
        for text, starts, is_copy in zip(*columns, strict=True):
            words = (text.as_py() or "").encode().split()
            removed = np.full(len(words), bool(is_copy.as_py()))
            if starts.is_valid:
                steps = np.zeros(len(words) + 1, np.int64)
                at = starts.values.to_numpy(zero_copy_only=False)
                np.add.at(steps, at, 1)
                np.add.at(steps, at + window, -1)
                removed |= np.cumsum(steps[:-1]) > 0
            kept = [words[i] for i in np.flatnonzero(~removed)] if removed.any() else words
            sizes.append(len(words))
            gone.append(len(words) - len(kept))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                                          pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

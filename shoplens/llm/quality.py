"""Quality rules for documents: fixed limits, then boosted trees over text statistics."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import boosting
from shoplens.llm.wordbatch import Words, line_spans, mixed, run_hashes, word_slices

#: Labelled documents that the trees are fitted on.
TRAINING_ROWS = 20_000
#: Words kept in the list of words that mark rejected documents.
LISTED_WORDS = 2_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Counts that only the trees use.
MORE_COUNTS = ["n_upper", "n_digits", "n_marks", "n_lines", "n_listed"]
#: Whether a higher statistic may only raise (1) or only lower (-1) the chance of being kept.
DIRECTIONS = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "capitals": -1,
              "digits": 0, "marks": -1, "line_length": 0, "listed_words": -1, "listed_share": -1}

_SYMBOLS, _UPPER, _DIGITS, _MARKS, _FIRST_BYTES = (np.zeros(256, bool) for _ in range(5))
_SYMBOLS[list(b"[#*$%&|<>]"[1:-1])] = True
_UPPER[65:91] = True
_DIGITS[48:58] = True
_MARKS[list(b"!?^~=_+@\\/{}")] = True
_FIRST_BYTES[[b for b in range(256) if b & 0xC0 != 0x80]] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


class QualityModel(NamedTuple):
    """``listed`` holds sorted hashes of the words that mark rejected documents."""

    trees: boosting.Trees
    listed: np.ndarray


def text_counts(words: Words, listed: np.ndarray) -> np.ndarray:
    """The counts of ``COUNTS`` and ``MORE_COUNTS`` for each text, one row per text."""
    data, n = words.data, len(words.bounds) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(sums[words.offsets])

    owner = words.text_of_word()
    in_word = np.concatenate([[0], np.cumsum(_FIRST_BYTES[data])])
    word_chars = np.bincount(owner, in_word[words.ends] - in_word[words.starts], n)

    starts, ends, line_owner = line_spans(data, words.offsets)
    with_word = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    lines = mixed(run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends) + line_owner.astype(np.uint64))
    lines, line_owner = lines[with_word], line_owner[with_word]
    repeated = _repeats(lines)
    n_dup_lines = np.bincount(line_owner[repeated[0]], minlength=n)

    first = words.windows(3)
    twice = _repeats(mixed(run_hashes(words.hashes, first, first + 3) + owner[first].astype(np.uint64)))[1]
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[first[twice] + k] = True
    n_repeat_words = np.bincount(owner[covered], minlength=n)

    n_listed = np.zeros(n)
    if len(listed):
        at = np.minimum(np.searchsorted(listed, bare := _bare_words(words)), len(listed) - 1)
        n_listed = np.bincount(owner[listed[at] == bare], minlength=n)
    return np.column_stack([np.diff(words.bounds), word_chars, per_text(_SYMBOLS[data]), n_dup_lines, n_repeat_words,
                            per_text(_UPPER[data]), per_text(_DIGITS[data]), per_text(_MARKS[data]),
                            np.bincount(line_owner, minlength=n), n_listed]).astype(np.int64)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys that occur earlier, and of all keys that occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.append(False, same)
    return order[later[:len(order)]], order[(later | np.append(same, False))[:len(order)]]


def _bare_words(words: Words) -> np.ndarray:
    """A hash of each word without its case (A to Z) and the marks around its letters."""
    letters = np.concatenate([np.flatnonzero(_LETTERS[words.data]), [len(words.data)]])
    starts = np.minimum(letters[np.searchsorted(letters, words.starts)], words.ends)
    ends = np.maximum(letters[np.searchsorted(letters, words.ends) - 1] + 1, starts)
    folded = words.data + np.uint8(32) * _UPPER[words.data]
    return run_hashes(folded.astype(np.uint64) + np.uint64(1), starts, np.minimum(ends, words.ends))


def statistics(counts: np.ndarray) -> np.ndarray:
    """The columns of ``DIRECTIONS`` from the counts of texts."""
    n_words, chars, symbols, dup_lines, repeats, upper, digits, marks, lines, listed = counts.T.astype(float)
    words, size = np.maximum(n_words, 1), np.maximum(chars, 1)
    return np.column_stack([np.log1p(n_words), chars / words, symbols / size, dup_lines / np.maximum(lines, 1),
                            repeats / words, upper / size, digits / size, marks / size, words / np.maximum(lines, 1),
                            listed, listed / words])


def fit_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn what to keep from ``labels`` (doc_id, quality, toxic).

    A document is a good example if its quality is 1 and toxic is not 1. The trees see a bounded
    sample of ``training_rows`` labelled documents, chosen by a hash of ``doc_id``. The word list
    comes from the same sample: words of at least five toxic documents, of which over 70% are toxic.
    """
    chosen = (labels.where("quality is not null").select("doc_id", "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            for words in word_slices(batch.column("text")):
                owner = words.text_of_word()
                keys = _bare_words(words)
                order = np.lexsort((keys, owner))
                keys, owner = keys[order], owner[order]
                new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[:len(keys)]
                keys, bad = keys[new], toxic[words.first + owner[new]]
                order = np.argsort(keys)
                keys, bad = keys[order], bad[order]
                starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
                if len(starts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[starts].view(np.int64)), pa.array(np.add.reduceat(bad.astype(np.int64), starts)),
                         pa.array(np.diff(np.append(starts, len(keys))))], ["word", "n_toxic", "n"])

    found = sample.select("text", "toxic").mapInArrow(distinct_words, "word long, n_toxic long, n long")
    listed = (found.groupBy("word").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
              .where("n_toxic >= 5 and n_toxic > 0.7 * n").orderBy(F.desc("n_toxic"), "word").limit(LISTED_WORDS))
    listed = np.sort(listed.toPandas().word.to_numpy(np.int64).view(np.uint64))
    table = _counted(sample.select("doc_id", "text", "quality", "toxic"), listed).toPandas()
    good = ((table.quality == 1) & (table.toxic != 1)).to_numpy(float)
    trees = boosting.fit(statistics(table[COUNTS + MORE_COUNTS].to_numpy()), good, list(DIRECTIONS.values()))
    return QualityModel(trees, listed)


def _counted(documents: DataFrame, listed: np.ndarray, trees: boosting.Trees | None = None) -> DataFrame:
    """The text statistics of every row in place of its ``text``, and with ``trees`` a ``score``."""
    others = [c for c in documents.columns if c != "text"]
    names = COUNTS + MORE_COUNTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.concatenate([text_counts(w, listed) for w in word_slices(batch.column("text"))]
                                    or [np.zeros((0, len(names)), np.int64)])
            score = [pa.array(trees.probability(statistics(counts)))] if trees else []
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + [pa.array(c) for c in counts.T] + score,
                                             others + names + ["score"] * len(score))

    kinds = dict(documents.dtypes)
    schema = ", ".join([f"{c} {kinds[c]}" for c in others] + [f"{c} long" for c in names]
                       + ["score double"] * (trees is not None))
    return documents.mapInArrow(run, schema)


def judge(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, text statistics, ``base_failed``, ``score`` and ``kept`` of every document.

    ``base_failed`` marks texts with fewer than 50 words, or with over half of their words in
    three-word passages that the text repeats. Of the others, those that the model gives a
    chance of ``threshold`` or more are kept. A NULL text has no words and so is not kept.
    """
    scored = _counted(documents.select("doc_id", "text"), model.listed, model.trees).select("doc_id", *COUNTS, "score")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))

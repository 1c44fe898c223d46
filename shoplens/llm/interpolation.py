"""Score documents with a bigram language model smoothed by deleted interpolation.

A token's probability mixes its share after the token before it, its share in all text, and an
even share for every known word and one unknown word. The weights depend on how often the token
before was seen, and are learned by expectation-maximisation on the counts that remain when a
document's own are left out.

Counts of pairs are about as many as tokens, so they are not moved one by one: documents are
taken in blocks, each block asks for its distinct tokens and pairs in packed lists, one for each
range of hashes, and gets the corpus counts back in the same order.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpointed
from shoplens.llm.buckets import bucketed
from shoplens.llm.wordbatch import mixed, word_slices

#: Text aimed at in one block.
BLOCK_BYTES = 4 << 20
#: Blocks whose tokens and pairs are about as many as those counted at once.
BLOCKS_PER_SHARD = 4
#: The token that ends a text, and stands before its first word.
END = np.uint64(0x5BD1E9955BD1E994)
_PAIR = np.uint64(1)


class Block(NamedTuple):
    """Tokens of a block's documents, each text followed by ``END``."""

    text: np.ndarray     # of each token, by row of the block
    keys: np.ndarray     # the distinct tokens and pairs, sorted; pairs are odd
    token: np.ndarray    # of each token, its place in ``keys``
    pair: np.ndarray     # of each token with the one before, its place in ``keys``
    learned: np.ndarray  # how often each key occurs in the documents to learn from


def read_block(texts: pa.ChunkedArray, learn: np.ndarray) -> Block:
    tokens, owner = [], []
    for words in word_slices(texts, fold_case=True):
        tokens.append(np.insert(words.hashes & ~_PAIR, words.bounds[1:], END))
        owner.append(words.first + np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds) + 1))
    tokens, owner = np.concatenate(tokens), np.concatenate(owner)
    pairs = mixed(np.append(END, tokens[:-1]) * np.uint64(0x9E3779B97F4A7C15) + tokens) | _PAIR
    both = np.concatenate([tokens, pairs])
    order = np.argsort(both)
    new = np.append(True, np.diff(both[order]) != 0)
    place = np.empty(len(both), np.int64)
    place[order] = np.cumsum(new) - 1
    learned = np.bincount(place, np.tile(learn[owner], 2), int(new.sum())).astype(np.int64)
    return Block(owner, both[order][new], place[:len(tokens)], place[len(tokens):], learned)


def _packed(numbers: np.ndarray) -> bytes:
    """Non-negative 64-bit integers, compressed; their highest bytes come last, since those are mostly zero.

    Most counts are small, which this codec stores in a few bits; the one for shuffled data needs whole bytes.
    """
    return len(numbers).to_bytes(8, "little") + pa.compress(
        numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    plain = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _requests(table: pa.Table, shards: int) -> pa.Table:
    """A block's distinct tokens and pairs with their counts, in one row for each shard of hashes."""
    block = read_block(table.column("text"), table.column("learn").to_numpy())
    limits = [(i << 64) // shards for i in range(1, shards)]
    cuts = [0, *np.searchsorted(block.keys, np.array(limits, np.uint64)).tolist(), len(block.keys)]
    rows = [(i, low, high) for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)) if high > low]
    return pa.table({
        "block": pa.array([table.column("block")[0].as_py()] * len(rows), pa.int64()),
        "shard": pa.array([i for i, _, _ in rows], pa.int64()),
        "keys": pa.array([_packed(np.diff(block.keys[low:high], prepend=np.uint64(0))) for _, low, high in rows], pa.binary()),
        "counts": pa.array([_packed(block.learned[low:high]) for _, low, high in rows], pa.binary())})


def _answers(table: pa.Table) -> pa.Table:
    """The corpus counts for every request of one shard, and the shard's own number of words and tokens."""
    keys = [np.cumsum(_unpacked(x.as_py())) for x in table.column("keys")]
    counts = np.concatenate([_unpacked(x.as_py()) for x in table.column("counts")]).astype(np.int64)
    sizes = np.cumsum([len(k) for k in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    new = np.append(True, np.diff(keys[order]) != 0)
    totals = np.add.reduceat(counts[order], np.flatnonzero(new))
    words = (keys[order][new] & _PAIR) == 0
    answer = np.empty(len(keys), np.int64)
    answer[order] = totals[np.cumsum(new) - 1]
    only_first = np.arange(table.num_rows) == 0
    return pa.table({"block": table.column("block"), "shard": table.column("shard"),
                     "totals": pa.array([_packed(x) for x in np.split(answer, sizes[:-1])], pa.binary()),
                     "n_words": pa.array(only_first * int((totals[words] > 0).sum())),
                     "n_tokens": pa.array(only_first * int(totals[words].sum()))})


def _counts(block: Block, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of a block, how often the corpus has it, the one before it, and the two in a row."""
    order = np.argsort(answers.column("shard").to_numpy())
    totals = np.concatenate([_unpacked(answers.column("totals")[int(i)].as_py()) for i in order]).astype(np.int64)
    token = totals[block.token]
    return token, _before(block, token), totals[block.pair]


def _before(block: Block, values: np.ndarray) -> np.ndarray:
    """The values of the tokens before; a text's first word comes after ``END``, like the text's own last token."""
    last = np.flatnonzero(np.append(np.diff(block.text) != 0, True))
    before = np.append(0, values[:-1])
    before[np.append(0, last[:-1] + 1)] = values[last]
    return before


def _context_class(count: np.ndarray) -> np.ndarray:
    """The weights' class of a token seen this often: the number of its binary digits."""
    return np.ceil(np.log2(np.maximum(count, 0) + 1)).astype(np.int64)


def _held_out_counts(table: pa.Table, answers: pa.Table, n_tokens: int, n_words: int) -> pa.Table:
    """How many tokens have which shares by the counts of all other documents, in steps of half a power of two."""
    learn = table.column("learn").to_numpy()
    block = read_block(table.column("text"), learn)
    token, before, pair = _counts(block, answers)

    def own(place: np.ndarray) -> np.ndarray:
        key = block.text * len(block.keys) + place
        order = np.argsort(key)
        new = np.append(True, np.diff(key[order]) != 0)
        counts = np.diff(np.append(np.flatnonzero(new), len(key)))
        out = np.empty(len(key), np.int64)
        out[order] = counts[np.cumsum(new) - 1]
        return out

    own_token = own(block.token)
    rest_before, rest_pair = before - _before(block, own_token), pair - own(block.pair)
    rest = n_tokens - np.bincount(block.text)[block.text]
    even = n_words + 1
    after = np.where(rest_pair > 0, rest_pair / np.maximum(rest_before, 1) * even, 0)
    alone = (token - own_token) / np.maximum(rest, 1) * even
    with np.errstate(divide="ignore", invalid="ignore"):
        steps = [np.where(x > 0, np.round(2 * np.log2(x)), -1000).astype(np.int64) for x in (after, alone)]
    frame = pd.DataFrame({"context": _context_class(rest_before), "after": steps[0], "alone": steps[1]})
    frame = frame[learn[block.text]].value_counts().rename("n").reset_index()
    return pa.Table.from_pandas(frame, preserve_index=False)


def fit_weights(held_out: pd.DataFrame, rounds: int = 50) -> np.ndarray:
    """Weights of the three shares for each class of the token before, one row per class.

    ``held_out`` has the number ``n`` of tokens by class and by their shares relative to an even
    one. Classes without tokens get equal weights; a token never seen before another gives the
    pair no weight.
    """
    weights = np.full((65, 3), 1 / 3)
    for context, rows in held_out.groupby("context"):
        n = rows.n.to_numpy(float)
        shares = np.column_stack([np.where(rows[c] > -1000, np.exp2(rows[c] / 2.0), 0) for c in ("after", "alone")]
                                 + [np.ones(len(rows))])
        for _ in range(rounds):
            parts = shares * weights[context]
            weights[context] = (parts / parts.sum(1, keepdims=True) * n[:, None]).sum(0) / n.sum()
    weights = np.maximum(weights, 1e-6)
    weights[0, 0] = 0
    return weights / weights.sum(1, keepdims=True)


def _scores(table: pa.Table, answers: pa.Table, n_tokens: int, n_words: int, weights: np.ndarray) -> pa.Table:
    block = read_block(table.column("text"), table.column("learn").to_numpy())
    token, before, pair = _counts(block, answers)
    weight = weights[_context_class(before)]
    share = (weight[:, 0] * pair / np.maximum(before, 1) + weight[:, 1] * token / max(n_tokens, 1)
             + weight[:, 2] / (n_words + 1))
    size = table.num_rows
    return pa.table({
        "doc_id": table.column("doc_id"), "held_out": pa.array(~table.column("learn").to_numpy()),
        "n_tokens": pa.array(np.bincount(block.text, minlength=size)),
        "n_known": pa.array(np.bincount(block.text[token > 0], minlength=size)),
        "train_tokens": pa.array(np.full(size, n_tokens)),
        "base_score": pa.array(np.bincount(block.text, np.log10((token + 1) / (n_tokens + n_words + 1)), size)),
        "score": pa.array(np.bincount(block.text, np.log10(share), size))})


def score_documents(documents: DataFrame, learn: str) -> DataFrame:
    """The log10 probability of every document's text, under a model of those for which ``learn`` holds.

    ``learn`` is an SQL condition on the columns of ``documents``; where it is NULL, the document
    is not learned from. Tokens are the words between white space, A to Z lower-cased, and one end
    token per text; a NULL text has the end token alone. Returned are ``doc_id``, ``held_out``
    (not learned from), ``n_tokens``, ``n_known`` (tokens that the model has seen),
    ``train_tokens``, ``base_score`` (single tokens with one added to each count) and ``score``.
    An empty table gives an empty result.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    shards = 1 + blocks // BLOCKS_PER_SHARD
    rows = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id",
                            F.coalesce(F.expr(learn), F.lit(False)).alias("learn"), "text")
    with bucketed(rows, "block", total) as texts:
        asked = texts.groupBy("block").applyInArrow(
            lambda table: _requests(table, shards), "block long, shard long, keys binary, counts binary")
        answers = checkpointed(asked.groupBy("shard").applyInArrow(
            _answers, "block long, shard long, totals binary, n_words long, n_tokens long"))
        n_tokens, n_words = (x or 0 for x in answers.agg(F.sum("n_tokens"), F.sum("n_words")).first())
        both = texts.groupBy("block").cogroup(answers.select("block", "shard", "totals").groupBy("block"))
        held_out = both.applyInArrow(lambda table, counts: _held_out_counts(table, counts, n_tokens, n_words),
                                     "context long, after long, alone long, n long")
        weights = fit_weights(held_out.groupBy("context", "after", "alone").agg(F.sum("n").alias("n")).toPandas())
        return checkpointed(both.applyInArrow(
            lambda table, counts: _scores(table, counts, n_tokens, n_words, weights),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))

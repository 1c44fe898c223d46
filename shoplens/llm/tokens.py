"""Count the tokens of documents, huge ones in overlapping chunks that many tasks encode.

A byte-level tokenizer first cuts a text into pre-tokens, from left to right, and then codes each by
itself. Where two encodings of the same text both start a pre-token at one place, all that follows is
equal. So a chunk may begin anywhere: it falls into step with the chunk before it at the first
pre-token start that both have in their overlap, and the counts are spliced there.
"""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpointed

#: Characters of a chunk, and of its overlap with the one before. Longer texts are cut.
CHUNK, OVERLAP = 1 << 16, 1 << 9
#: How much wider the overlap gets when two chunks have no common pre-token start.
WIDER = 16
#: Texts encoded at a time.
BATCH = 128
_COUNTS = "doc_id long, n_bytes long, n_tokens long"


def count_tokens(documents: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document, as if encoded in one piece.

    ``tokenizer`` is a byte-level file of the ``tokenizers`` library without a normalizer. No tokens
    are added; its special strings count as one token each where a text holds them. NULL texts
    count as empty. Every row gives one result row, also where rows or a ``doc_id`` repeat or ``doc_id``
    is NULL; other columns are ignored.

    Texts of more than ``chunk`` characters are cut. Those with chunks that never fall into step, as in a single
    word longer than the overlap, are cut again with a wider overlap, in the end into one chunk.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    short = texts.where(F.char_length("text") <= chunk).select("doc_id", n_bytes, "text")
    counted = short.mapInArrow(_whole_texts(definition), _COUNTS)

    # The rows get their key before they are written, so that it stays when a task is repeated.
    cut = checkpointed(texts.where(F.char_length("text") > chunk).select(
        F.monotonically_increasing_id().alias("key"), "doc_id", n_bytes, "text"))
    while not cut.isEmpty():
        spliced = checkpointed(splice(encoded_chunks(cut, definition, chunk, overlap)))
        counted = counted.union(cut.drop("text").join(spliced.where("in_step"), "key").select("doc_id", "n_bytes", "n_tokens"))
        cut = cut.join(spliced.where("not in_step"), "key", "left_semi")
        overlap *= WIDER
        chunk = max(chunk, 4 * overlap)
    return counted


def _whole_texts(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        encode = Tokenizer.from_str(definition).encode_batch_fast
        for batch in batches:
            counts = [len(found) for at in range(0, len(batch), BATCH)
                      for found in encode(batch.column("text")[at:at + BATCH].to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return run


def encoded_chunks(texts: DataFrame, definition: str, chunk: int, overlap: int) -> DataFrame:
    """``key``, ``chunk``, ``n_tokens`` and the pre-token starts in both overlaps of every chunk of ``texts``.

    A chunk begins ``overlap`` characters before the end of the one before. ``head`` and ``tail`` map the places
    of the starts in the text to the number of the chunk's tokens before them. Starts near a chunk's end
    are left out, since what follows the cut could move them.
    """
    special = max((len(token["content"]) for token in json.loads(definition)["added_tokens"]), default=0)
    # A pre-token's end depends on three characters after it at most, or on a special string that begins there.
    unsettled = special + 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                for number, start in enumerate(range(0, len(text), chunk)):
                    start = max(start - overlap, 0)
                    end = (number + 1) * chunk
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key]), pa.array([number], pa.int32()), pa.array([start]), pa.array([text[start:end]])],
                        ["key", "chunk", "start", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(definition)
        for batch in batches:
            for key, number, start, text in zip(*(batch.column(c) for c in ("key", "chunk", "start", "text")), strict=True):
                text = text.as_py()
                found = tokenizer.encode(text, add_special_tokens=False)
                before = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1))
                at = np.array(found.offsets, np.int64).reshape(-1, 2)[before, 0]
                sides = [(at < overlap) & (start.as_py() > 0), (at >= len(text) - overlap) & (at < len(text) - unsettled)]
                maps = [list(zip((at[side] + start.as_py()).tolist(), before[side].tolist(), strict=True)) for side in sides]
                kind = pa.map_(pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()]), pa.array([number.as_py()], pa.int32()), pa.array([len(found)]),
                     pa.array(maps[:1], kind), pa.array(maps[1:], kind)], ["key", "chunk", "n_tokens", "head", "tail"])

    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = texts.select("key", "text").mapInArrow(cut, "key long, chunk int, start long, text string")
    return chunks.repartition(tasks, "key", "chunk").mapInArrow(
        encode, "key long, chunk int, n_tokens long, head map<long,long>, tail map<long,long>")


def splice(chunks: DataFrame) -> DataFrame:
    """``key``, ``n_tokens`` and ``in_step``: whether each chunk of the text fell into step with the one before it."""
    after = Window.partitionBy("key").orderBy("chunk")
    joints = chunks.select("key", "n_tokens", "tail", F.lead("head").over(after).alias("head"))
    at = F.get(F.array_intersect(F.map_keys("tail"), F.map_keys("head")), F.lit(0))
    joints = joints.withColumn("at", at)
    # The tokens up to the common start come from this chunk, those after it from the next.
    own = F.when(F.col("head").isNull(), F.col("n_tokens")).otherwise(F.col("tail")[F.col("at")] - F.col("head")[F.col("at")])
    return joints.groupBy("key").agg(F.sum(own).alias("n_tokens"), F.bool_and(F.expr("head is null or at is not null")).alias("in_step"))

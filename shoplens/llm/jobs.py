"""The corpus operators applied to the tables of a data folder.

Most functions take the session and the folder that holds ``documents``, ``labels``, ``pages``
and ``benchmark`` as ``<name>.parquet``, read their tables whole and return one DataFrame. The others take
the documents or conversations themselves.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpointed
from shoplens.llm import (decontamination, extraction, interpolation, language, lines, packing, passages, periodic, prefixes, quality,
                          simhash, tokens)
from shoplens.sources.tables import read_table

#: The tokenizer's file in the folder that TOKENIZER_DIR names, and the token that ends a document.
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
#: The tokenizer whose tokens limit a model's context, and that limit.
CONTEXT_TOKENIZER_FILE, CONTEXT_TOKENS = "byte_bpe_50k.json", 1024


def tokenizer_path(file: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with up to a tenth of its characters edited."""
    return decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of three-word shingles within two bits."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    return passages.remove_repeats(read_table(spark, data_dir, "documents"), window=50)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_text(read_table(spark, data_dir, "pages"), extraction.fit_extraction())


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that resemble a line of an earlier document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.deduplicate_lines(documents).select("row.doc_id", "text", "n_lines", "n_removed")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores; every seventh document by checksum is held out of the learning."""
    return interpolation.score_documents(read_table(spark, data_dir, "documents"),
                                         learn="crc32(cast(doc_id as string)) % 7 != 2")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; every fourth one by checksum is held out of the learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    found = language.identify(documents, language.fit_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for each document."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(documents, read_table(spark, data_dir, "labels"))
    return quality.judge(documents, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path(), END_ID, capacity=4096)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096)


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The tree of the conversations' shared beginnings, with a checksum of those that end at each node.

    ``conversations`` has a ``conv_id`` and its ``turns``.
    """
    # Written once, as the tree and the checksums both read them.
    ids = checkpointed(prefixes.conversation_ids(conversations))
    # Nodes where no conversation ends get a key of their own, which finds nothing, so that they don't meet in one task.
    tree = prefixes.prefix_tree(ids).withColumn("path", F.coalesce("path", F.xxhash64("conv_id", "depth")))
    return tree.join(prefixes.ended_digests(ids), "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Each document's longest stretch of repeating words, and checksums of all such stretches and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda x: F.struct(x.length, -x.start, -x.period)))
    found = periodic.collapse_runs(documents).withColumn("longest", longest)
    lines = F.transform("runs", lambda x: F.concat(x.start, F.lit(","), x.length, F.lit(","), x.period, F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), F.col("longest.length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether that is more than a context holds."""
    counts = tokens.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(CONTEXT_TOKENIZER_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)

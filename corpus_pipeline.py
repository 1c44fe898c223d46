"""Turn raw documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before
has kept, and the folder with the labels and the benchmark; each result is written as Parquet and
read again for the next stage.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpoint_root, checkpointed
from shoplens.llm import decontamination, jobs, lines, packing, quality, simhash
from shoplens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    # The whole row stands in for its id, so rows that share an id or have none are judged one by one.
    return quality.judge(docs.select(F.struct("*").alias("doc_id"), "text"), model).where("kept").select("doc_id.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that resemble a line of an earlier document, and documents without any other line."""
    left = lines.deduplicate_lines(docs).where("n_removed = 0 or trim(text) != ''").select("row.*", "text")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece, with its tokens ``ids``, its place in sequences of 4096 tokens.

    The tokens are written once and stay out of the ranking. They return by a key of their own,
    as documents may share a ``doc_id``.
    """
    pieces = packing.token_pieces(docs, jobs.tokenizer_path(), jobs.END_ID)
    pieces = checkpointed(pieces.withColumn("ids_crc32", F.crc32("ids")).withColumn("key", F.monotonically_increasing_id()))
    return packing.pack(pieces.drop("ids")).join(pieces.select("key", "ids"), "key").drop("key")


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

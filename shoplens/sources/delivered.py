"""Delivered CSV files: lenient parsing of raw lines into typed events, and file digests.

The sender delivers headerless files meant to read
``user_id,item_id,category_id,behavior_type,timestamp``. Files arrive as rows of
``(file_name, line_no, line)``. Parsing is done with built-in column expressions, so it runs
inside whole-stage code generation and never stops on a malformed line:

* a byte-order mark starting a file and one trailing carriage return are not data;
* blank lines give no row; every other line gives exactly one row;
* fields are split on every comma, and a field wholly wrapped in double quotes loses them;
* missing fields are NULL, extra fields are ignored, and an empty field is NULL;
* a number is an optional minus sign and ASCII digits that fit in 64 bits, else NULL;
* the behaviour keeps its text exactly.
"""

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: An optional minus sign and ASCII digits, from the very start to the very end of a field.
NUMBER = r"\A-?[0-9]+\z"


def line_text(line: Column, strip_bom: Column) -> Column:
    """The line without a leading byte-order mark (where ``strip_bom``) and one trailing CR."""
    no_bom = F.when(strip_bom, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    return F.regexp_replace(no_bom, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Comma-separated fields, each losing double quotes that wrap it whole."""
    def unquote(f):
        wrapped = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        return F.when(wrapped, F.substring(f, 2, F.length(f) - 2)).otherwise(f)
    return F.transform(F.split(text, ",", -1), unquote)


def parse_number(field: Column) -> Column:
    """64-bit integer of a strict decimal field; NULL for anything else, overflow included."""
    return F.when(field.rlike(NUMBER), field.try_cast("bigint"))


def field_at(fields: Column, position: int) -> Column:
    return F.try_element_at(fields, F.lit(position))


def parse_event_lines(lines: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed event rows from delivered lines, one per non-blank line (header and junk included).

    ``keep`` names extra input columns carried through, such as ``file_name``.
    """
    text = line_text(F.col("line"), F.col("line_no") == 1)
    staged = lines.select(*keep, text.alias("_text")).where(F.col("_text") != "")
    fields = split_fields(F.col("_text"))
    staged = staged.select(*keep, fields.alias("_f"))
    behavior = field_at(F.col("_f"), 4)
    return staged.select(
        *keep,
        parse_number(field_at(F.col("_f"), 1)).alias("user_id"),
        parse_number(field_at(F.col("_f"), 2)).alias("item_id"),
        parse_number(field_at(F.col("_f"), 3)).alias("category_id"),
        F.when(behavior != "", behavior).alias("behavior_type"),
        parse_number(field_at(F.col("_f"), 5)).alias("timestamp"),
    )


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Events of all headerless CSV files at or below ``path``, parsed by the rules above.

    Only a line feed ends a line. The text reader itself drops a byte-order mark that starts a file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    return parse_event_lines(lines.select(F.col("value").alias("line"), F.lit(0).alias("line_no")))


DIGEST_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("received_lines", LongType()),
    StructField("sha256", StringType()),
])


def file_digests(lines: DataFrame) -> DataFrame:
    """``(file_name, received_lines, sha256)`` of every received file.

    Files are hash-partitioned by name and their lines sorted within the partition, so each
    file is hashed by exactly one task in line order.
    """
    def digest_partition(batches):
        # SHA-256 of each file's lines, each followed by a line feed, fed in line order. Rows
        # arrive sorted by (file_name, line_no) within the partition and the hash is updated
        # once per batch, so memory stays constant however large a file is. Defined here so the
        # function travels to the Python workers by value, needing only hashlib and pandas.
        name, digest, count = None, None, 0
        out = []
        for pdf in batches:
            for file_name, lines_of_file in pdf.groupby("file_name", sort=False)["line"]:
                if file_name != name:
                    if name is not None:
                        out.append((name, count, digest.hexdigest()))
                    name, digest, count = file_name, hashlib.sha256(), 0
                digest.update("\n".join([*lines_of_file, ""]).encode("utf-8"))
                count += len(lines_of_file)
            if len(out) >= 1024:
                yield pd.DataFrame(out, columns=["file_name", "received_lines", "sha256"])
                out = []
        if name is not None:
            out.append((name, count, digest.hexdigest()))
        if out:
            yield pd.DataFrame(out, columns=["file_name", "received_lines", "sha256"])

    ordered = (lines.select("file_name", "line_no", "line")
               .repartition("file_name").sortWithinPartitions("file_name", "line_no"))
    return ordered.mapInPandas(digest_partition, DIGEST_SCHEMA)

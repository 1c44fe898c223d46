"""Parquet tables of the shop, one file or folder per table under a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

BEHAVIOR_LOG_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", LongType()),
    StructField("behavior_type", StringType()),
    StructField("timestamp", LongType()),
])

BEHAVIOR_CSV_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

CSV_MANIFEST_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("delivered_at", TimestampType()),
    StructField("byte_size", LongType()),
    StructField("line_count", LongType()),
    StructField("sha256", StringType()),
])

EVENT_FEED_SCHEMA = StructType([
    StructField("feed_offset", LongType()),
    StructField("feed_partition", IntegerType()),
    StructField("arrival_ts", TimestampType()),
    StructField("event_id", StringType()),
    *BEHAVIOR_LOG_SCHEMA.fields,
])

WEEKDAY_LABELS_SCHEMA = StructType([
    StructField("lang", StringType()),
    StructField("weekday_num", IntegerType()),
    StructField("label", StringType()),
])

SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG_SCHEMA,
    "behavior_csv": BEHAVIOR_CSV_SCHEMA,
    "csv_manifest": CSV_MANIFEST_SCHEMA,
    "event_feed": EVENT_FEED_SCHEMA,
    "weekday_labels": WEEKDAY_LABELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Size of table ``name`` as stored, from the file system alone."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

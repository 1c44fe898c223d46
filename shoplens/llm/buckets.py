"""Documents laid out for several joins on one key."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

#: Text aimed at in one bucket.
BUCKET_BYTES = 64 << 20


@contextmanager
def bucketed(df: DataFrame, key: str, total_bytes: int) -> Iterator[DataFrame]:
    """``df`` as a table bucketed by ``key``, so that later joins and groupings on it move only the other side.

    The table lies in the warehouse, which all executors share, and is dropped at the end; what is
    computed from it has to be written before.
    """
    spark = df.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total_bytes // BUCKET_BYTES)
    name = f"documents_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")

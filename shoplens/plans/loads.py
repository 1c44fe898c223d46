"""Table-building jobs: the date-partitioned event table and incremental loads of delivered files.

Exactly-once without a transactional table format rests on two rules:

* every write replaces whole partitions that belong to one unit of work (a date, or a batch
  of files), so repeating a write never doubles rows;
* a unit is recorded in a ledger only after its data is written, so a restart redoes at
  most the unit that was in flight, and redoing it rewrites the same partitions.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from shoplens.checkpoints import checkpointed, delete_folder, staged
from shoplens.constants import EVENT_COLUMNS
from shoplens.functions.rates import pct
from shoplens.operators import history
from shoplens.operators.cleaning import LABELLED_COLUMNS, clean_events, clean_labelled_events
from shoplens.operators.quality import event_tasks, judge_events
from shoplens.plans.storage import job_dir
from shoplens.sources.delivered import file_digests, parse_event_lines
from shoplens.sources.tables import read_table, table_bytes

LOADED_COLUMNS = ("file_name",) + LABELLED_COLUMNS
#: Lines after which a load begins a new batch.
BATCH_LINES = 10_000_000

_LEDGER_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("status", StringType()),
    StructField("sha256", StringType()),
    StructField("received_lines", LongType()),
    StructField("batch", LongType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_by_date(events: DataFrame, path: str) -> None:
    """Write rows partitioned by ``date``, replacing only the dates present."""
    # A large date is split over several tasks and files; small ones are kept together.
    (events.hint("rebalance", "date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def _replaced(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to ``path`` in place of its last version, and read back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def date_range_reach(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Distinct users and buyers of every range of days, answered from the table ``reach_steps`` that this writes."""
    steps = history.reach_steps(clean_events(read_table(spark, data_dir, "behavior_log")))
    return history.reach_of_ranges(_replaced(steps, f"{job_dir(spark, 'date_range_reach', data_dir, root)}/reach_steps"))


def item_category_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the periods in which items had a category as the table ``periods``, for other jobs to look items up in."""
    periods = history.item_category_history(clean_events(read_table(spark, data_dir, "behavior_log")))
    return _replaced(periods, f"{job_dir(spark, 'item_category_history', data_dir, root)}/periods")


def events_by_date_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the cleaned events partitioned by local date and return the table read back.

    Rerunning on the same input overwrites exactly the dates present, so rows are neither
    lost nor doubled; dates absent from the input keep their earlier contents.
    """
    path = f"{job_dir(spark, 'events_by_date_table', data_dir, root)}/events"
    events = clean_labelled_events(read_table(spark, data_dir, "behavior_log"),
                                   read_table(spark, data_dir, "weekday_labels"))
    schema = events.schema
    write_by_date(events, path)
    return spark.read.schema(schema).parquet(path).select(*LABELLED_COLUMNS)


def trusted_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write and return the events analyses can trust; write the others, with the reason, beside them.

    Categories are repaired first, then all events of crawlers go, then repeats of one event.
    ``set_aside`` holds ``copies`` of each event for the ``reason`` ``crawler`` or ``repeated``.
    """
    base = job_dir(spark, "trusted_events", data_dir, root)
    events = clean_events(read_table(spark, data_dir, "behavior_log"))
    tasks = event_tasks(spark, table_bytes(spark, data_dir, "behavior_log"))
    with staged(judge_events(events, tasks=tasks)) as judged:
        judged.where("not crawler").select(*EVENT_COLUMNS).write.mode("overwrite").parquet(f"{base}/events")
        surplus = F.when(F.col("crawler"), F.col("copies")).otherwise(F.col("copies") - 1)
        reason = F.when(F.col("crawler"), "crawler").otherwise("repeated")
        (judged.select(*EVENT_COLUMNS, reason.alias("reason"), surplus.alias("copies")).where("copies > 0")
         .write.mode("overwrite").parquet(f"{base}/set_aside"))
        return spark.read.schema(judged.select(*EVENT_COLUMNS).schema).parquet(f"{base}/events")


def file_decisions(manifest: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """What to do with every listed file that ``ledger`` does not hold yet, in delivery order.

    ``status`` is ``held_back`` unless the file is complete (present, with the listed line count
    and, when given, a matching SHA-256); a complete file is ``resend`` when its content was
    loaded before or comes with an earlier complete file, else ``load``. ``position`` is the
    delivery order (delivered_at, then file name). The window runs over manifest rows, one per
    delivered file. Only files that are not in the ledger are read and hashed.
    """
    listed = manifest.groupBy("file_name").agg(
        F.min("delivered_at").alias("delivered_at"), F.max("line_count").alias("line_count"),
        F.max("sha256").alias("sha256_sent")).join(ledger.select("file_name"), "file_name", "left_anti")
    received = lines.join(listed.select("file_name"), "file_name", "left_semi")
    loaded = (ledger.where(F.col("status") == "load").select("sha256", "received_lines").distinct()
              .withColumn("is_loaded", F.lit(True)))
    files = listed.join(file_digests(received), "file_name", "left").join(loaded, ["sha256", "received_lines"], "left")
    complete = (F.col("received_lines").isNotNull() & (F.col("received_lines") == F.col("line_count"))
                & (F.col("sha256_sent").isNull() | (F.col("sha256_sent") == F.col("sha256"))))
    ordered = files.withColumn("complete", complete).withColumn(
        "position", F.row_number().over(Window.orderBy("delivered_at", "file_name")))
    first_copy = F.min(F.when(F.col("complete"), F.col("position"))).over(
        Window.partitionBy("sha256", "received_lines"))
    status = (F.when(~F.col("complete"), F.lit("held_back"))
              .when(F.col("is_loaded") | (first_copy < F.col("position")), F.lit("resend"))
              .otherwise(F.lit("load")))
    return ordered.select("file_name", "position", status.alias("status"), "sha256", "received_lines")


def incremental_file_load(spark: SparkSession, data_dir: str, root: str | None = None,
                          files_per_batch: int | None = None, on_batch=None) -> DataFrame:
    """Load complete delivered files in delivery order into the cleaned event table, once each.

    The events of all files to load are cleaned in one pass and staged by batch: ``files_per_batch``
    files in delivery order, or by default as many as hold ``BATCH_LINES`` lines, so that the work
    follows the lines delivered and not the number of files. Each batch then becomes a partition of the
    table, with its events by date, and its files are recorded in the ledger as ``load`` or ``resend`` with
    the digest of their content. Held-back files are listed in a separate table that every run
    replaces, so they are checked again on the next run. ``on_batch(batch_events)`` runs between
    a batch's write and its ledger entry. Returns the whole table, without batches that the ledger doesn't hold.
    """
    base = job_dir(spark, "incremental_file_load", data_dir, root)
    table_path, ledger_path, staged = f"{base}/events", f"{base}/ledger", f"{base}/staged-{uuid.uuid4().hex}"
    lines = read_table(spark, data_dir, "behavior_csv")
    labels = read_table(spark, data_dir, "weekday_labels")
    ledger = _read_or_empty(spark, ledger_path, _LEDGER_SCHEMA)
    start = ledger.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]

    decisions = checkpointed(file_decisions(read_table(spark, data_dir, "csv_manifest"), lines, ledger))
    # Held-back files are re-examined on every run, so their list is replaced each time.
    (decisions.where(F.col("status") == "held_back").select("file_name", "position")
     .write.mode("overwrite").parquet(f"{base}/held_back"))
    in_order = Window.orderBy("position")
    if files_per_batch:
        batch = F.floor((F.row_number().over(in_order) - 1) / F.lit(files_per_batch))
    else:
        batch = F.floor((F.sum("received_lines").over(in_order) - F.col("received_lines")) / F.lit(BATCH_LINES))
    batched = checkpointed(decisions.where(F.col("status") != "held_back").withColumn("batch", batch.cast("long")))
    batches = sorted(r[0] for r in batched.select("batch").distinct().collect())
    if batches:
        to_load = batched.where(F.col("status") == "load").select("file_name", "batch")
        parsed = parse_event_lines(lines.join(to_load, "file_name"), keep=("file_name", "batch"))
        events = clean_labelled_events(parsed, labels, keep=("file_name", "batch"))
        schema = StructType([f for f in events.schema.fields if f.name != "batch"] + [events.schema["batch"]])
        events.hint("rebalance", "batch").write.partitionBy("batch").parquet(staged)
        try:
            all_events = spark.read.schema(schema).parquet(staged)
            for b in batches:
                batch_events = all_events.where(F.col("batch") == b).drop("batch")
                (batch_events.hint("rebalance", "date").write.mode("overwrite").partitionBy("date")
                 .parquet(f"{table_path}/batch={start + b}"))
                if on_batch is not None:
                    on_batch(batch_events)
                (batched.where(F.col("batch") == b).drop("batch", "position")
                 .write.mode("overwrite").parquet(f"{ledger_path}/batch={start + b}"))
        finally:
            delete_folder(spark, staged)
    recorded = [r[0] for r in _read_or_empty(spark, ledger_path, _LEDGER_SCHEMA).select("batch").distinct().collect()]
    return _loaded_events(spark, table_path, recorded)


def _loaded_events(spark: SparkSession, path: str, batches: list[int]) -> DataFrame:
    schema = StructType([StructField(c, t) for c, t in _loaded_types()] + [StructField("batch", LongType())])
    return _read_or_empty(spark, path, schema).where(F.col("batch").isin(batches)).select(*LOADED_COLUMNS)


def load_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """``(file_name, status, batch)``: loaded and resent files by batch, plus files now held back."""
    base = job_dir(spark, "incremental_file_load", data_dir, root)
    done = _read_or_empty(spark, f"{base}/ledger", _LEDGER_SCHEMA).select("file_name", "status", "batch")
    held_schema = StructType([StructField("file_name", StringType()), StructField("position", IntegerType())])
    held = _read_or_empty(spark, f"{base}/held_back", held_schema).select(
        "file_name", F.lit("held_back").alias("status"), F.lit(None).cast("long").alias("batch"))
    return done.unionByName(held)


def _loaded_types():
    types = {"file_name": StringType(), "user_id": LongType(), "item_id": LongType(), "category_id": LongType(),
             "behavior_type": StringType(), "timestamp": LongType(), "datetime": TimestampNTZType(),
             "date": DateType(), "hour": IntegerType(), "weekday_num": IntegerType(), "day_of_week": StringType()}
    return [(c, types[c]) for c in LOADED_COLUMNS]


def daily_metrics(events: DataFrame) -> DataFrame:
    """``(date, dau, total_actions, active_items, pv, buy, pv_to_buy)`` per local date."""
    bt = F.col("behavior_type")
    return events.groupBy("date").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count(F.lit(1)).alias("total_actions"),
        F.count_distinct("item_id").alias("active_items"),
        F.count_if(bt == "pv").alias("pv"),
        F.count_if(bt == "buy").alias("buy"),
    ).withColumn("pv_to_buy", pct(F.col("buy"), F.col("pv")))


METRIC_COLUMNS = ("date", "dau", "total_actions", "active_items", "pv", "buy", "pv_to_buy")


def daily_metrics_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep a per-date metrics table current as delivered files are loaded.

    New files go into the table of :func:`incremental_file_load`. The dates that files not yet
    counted here have events on are then recomputed from that table and replaced in the metrics
    table; other dates stay. Which files are counted is recorded afterwards, so a run that was
    stopped is made good by the next one.
    """
    events = incremental_file_load(spark, data_dir, root, files_per_batch)
    base = job_dir(spark, "daily_metrics_upsert", data_dir, root)
    metrics_path, counted_path = f"{base}/metrics", f"{base}/counted_files"
    counted = _read_or_empty(spark, counted_path, StructType([StructField("file_name", StringType())]))
    new = checkpointed(load_ledger(spark, data_dir, root).where(F.col("status") == "load").select("file_name")
                       .join(counted, "file_name", "left_anti"))
    touched = [r[0] for r in events.join(new, "file_name", "left_semi").select("date").distinct().collect()]
    if touched:
        write_by_date(daily_metrics(events.where(F.col("date").isin(touched))), metrics_path)
    if not new.isEmpty():
        new.write.mode("append").parquet(counted_path)
    metric_schema = StructType([
        StructField("date", DateType()), StructField("dau", LongType()), StructField("total_actions", LongType()),
        StructField("active_items", LongType()), StructField("pv", LongType()), StructField("buy", LongType()),
        StructField("pv_to_buy", DoubleType())])
    return _read_or_empty(spark, metrics_path, metric_schema).select(*METRIC_COLUMNS).orderBy("date")


# DuckDB statement of the files a load takes and their cleaned events, for tests: complete
# files in delivery order, resends of an earlier complete file skipped, lines parsed and cleaned.
LOADED_EVENTS_SQL = """
WITH digests AS (
  SELECT file_name, count(*) AS n, sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS digest
  FROM behavior_csv GROUP BY file_name
),
listed AS (SELECT file_name, min(delivered_at) AS delivered_at, max(line_count) AS line_count,
                  max(sha256) AS sha FROM csv_manifest GROUP BY file_name),
files AS (
  SELECT l.file_name, d.digest, d.n,
         row_number() OVER (ORDER BY l.delivered_at, l.file_name) AS position,
         d.n IS NOT NULL AND d.n = l.line_count AND (l.sha IS NULL OR l.sha = d.digest) AS complete
  FROM listed l LEFT JOIN digests d USING (file_name)
),
loaded AS (
  SELECT file_name FROM files f WHERE complete AND NOT EXISTS (
    SELECT 1 FROM files g WHERE g.complete AND g.digest = f.digest AND g.n = f.n AND g.position < f.position)
),
t AS (
  SELECT c.file_name, c.line_no,
         regexp_replace(CASE WHEN c.line_no = 1 THEN regexp_replace(c.line, '^' || chr(65279), '') ELSE c.line END,
                        chr(13) || '$', '') AS text
  FROM behavior_csv c JOIN loaded USING (file_name)
),
f AS (
  SELECT file_name, list_transform(string_split(text, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN x[2:length(x) - 1] ELSE x END) AS fs
  FROM t WHERE text <> ''
),
p AS (
  SELECT file_name,
         CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(fs[2], '-?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(fs[3], '-?[0-9]+') THEN TRY_CAST(fs[3] AS BIGINT) END AS category_id,
         nullif(fs[4], '') AS behavior_type,
         CASE WHEN regexp_full_match(fs[5], '-?[0-9]+') THEN TRY_CAST(fs[5] AS BIGINT) END AS "timestamp"
  FROM f
),
events AS (
  SELECT file_name, user_id, item_id, category_id, behavior_type, "timestamp",
         make_timestamp(("timestamp" + 28800) * 1000000) AS datetime,
         CAST(make_timestamp(("timestamp" + 28800) * 1000000) AS DATE) AS date,
         CAST(hour(make_timestamp(("timestamp" + 28800) * 1000000)) AS INTEGER) AS hour,
         CAST(isodow(make_timestamp(("timestamp" + 28800) * 1000000)) AS INTEGER) AS weekday_num
  FROM p WHERE "timestamp" BETWEEN 1509465600 AND 1514764800 AND behavior_type IN ('pv', 'cart', 'fav', 'buy')
),
zh_labels AS (SELECT weekday_num, min(label) AS day_of_week FROM weekday_labels
              WHERE lang = 'zh' AND weekday_num BETWEEN 1 AND 7 GROUP BY weekday_num)
"""

INCREMENTAL_FILE_LOAD_SQL = LOADED_EVENTS_SQL + """
SELECT e.*, l.day_of_week FROM events e LEFT JOIN zh_labels l USING (weekday_num)
"""

DAILY_METRICS_UPSERT_SQL = LOADED_EVENTS_SQL + """
SELECT date, count(DISTINCT user_id) AS dau, count(*) AS total_actions, count(DISTINCT item_id) AS active_items,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv, count(*) FILTER (WHERE behavior_type = 'buy') AS buy,
       (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE
         / nullif(count(*) FILTER (WHERE behavior_type = 'pv'), 0) * 100 AS pv_to_buy
FROM events GROUP BY date ORDER BY date
"""

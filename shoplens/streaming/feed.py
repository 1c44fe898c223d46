"""Streaming jobs over the at-least-once event feed.

The feed is processed in two streaming stages, each with its own checkpoint under the job
folder, so a stop at any point resumes without losing or repeating events:

1. ``ingest``: the feed is read as a stream; a stateful aggregate keeps, per ``event_id``,
   the delivery with the smallest ``feed_offset`` and the micro-batches that first and last held
   the event. So the state alone tells which events are new, and a micro-batch never reads what
   earlier ones wrote. It writes its new events to its own ``batch_id=N`` partition with overwrite, so
   a replayed batch rewrites the same rows: the table holds each event exactly once, however late
   a redelivery comes and in whatever order the feed's files are found.
2. aggregates: the first-delivery table is read back as a stream and aggregated with
   stateful streaming aggregations in update mode. No watermark is set, so late events
   always reach their window, day or session. Each micro-batch's updated groups are written
   to a change log partition ``batch_id=N`` (again overwritten on replay). All aggregates
   used are monotone (counts, minima, maxima), so the final result per group is the max (or
   min) over its logged versions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.checkpoints import staged
from shoplens.constants import BEHAVIORS, BUY, CART, LOCAL_TZ, LOG_END, LOG_START
from shoplens.functions.time import epoch_to_local, instant_to_local, local_calendar
from shoplens.operators.audience import stage_funnel
from shoplens.operators.cleaning import in_bounds, known_behavior
from shoplens.plans.storage import job_dir
from shoplens.sources.tables import EVENT_FEED_SCHEMA, table_path

FEED_COLUMNS = tuple(f.name for f in EVENT_FEED_SCHEMA.fields)
FIRST_SCHEMA = StructType(EVENT_FEED_SCHEMA.fields + [StructField("batch_id", LongType())])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``event_feed`` table of ``data_dir`` as a streaming DataFrame with a declared schema."""
    path = table_path(data_dir, "event_feed")
    reader = spark.readStream.schema(EVENT_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as a streaming table with one row per event that a micro-batch holds, to be written in update mode.

    Each row has the event's delivery with the smallest offset so far, the latest ``last_arrival`` of its deliveries,
    and whether the event is ``fresh``, in no earlier micro-batch, or ``corrected`` by an offset that was found late.
    """
    # The time of a micro-batch is logged with it, so a repeated one gets the same.
    feed = feed_stream(spark, data_dir).withColumn("seen", F.current_timestamp())
    keyed = feed.groupBy("event_id").agg(
        F.min_by(F.struct(*[c for c in FEED_COLUMNS if c != "event_id"], "seen"), F.col("feed_offset")).alias("d"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"), F.max("arrival_ts").alias("last_arrival"))
    fresh = F.col("first_seen") == F.col("last_seen")
    return keyed.select("event_id", "d.*", "last_arrival", fresh.alias("fresh"), (~fresh & (F.col("d.seen") == F.col("last_seen"))).alias("corrected"))


def ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Run the exactly-once ingest stream to completion; return the job's folder.

    ``first_deliveries`` has every event once, ``events`` those of them that pass cleaning. Where a smaller offset
    of an event already written is found late, ``corrections`` records it, which readers of the tables apply.
    """
    base = job_dir(spark, "stream_ingest", data_dir, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is staged once for the three tables.
        with staged(batch) as rows:
            fresh = rows.where("fresh").select(*FEED_COLUMNS)
            corrections = rows.where("corrected").select(*FEED_COLUMNS)
            for name, table in (("first_deliveries", fresh), ("events", fresh.where(_valid(fresh))), ("corrections", corrections)):
                table.write.mode("overwrite").parquet(f"{base}/{name}/batch_id={batch_id}")

    run_to_end(deliveries(spark, data_dir), write_batch, f"{base}/checkpoint")
    return base


def run_to_end(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process what the source holds and ``checkpoint`` does not yet record, in update mode, and stop."""
    query = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def first_delivery_table(spark: SparkSession, data_dir: str, root: str | None = None,
                         table: str = "first_deliveries") -> DataFrame:
    """``first_deliveries`` or ``events`` of the ingest, each event with its smallest offset so far."""
    base = ingest(spark, data_dir, root)
    return _corrected(_ingested(spark, base, table), _ingested(spark, base, "corrections"))


def _ingested(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A table of the ingest in folder ``base`` as it was written; empty before the first micro-batch."""
    if not _is_dir(spark, f"{base}/{table}"):
        return spark.createDataFrame([], EVENT_FEED_SCHEMA)
    return spark.read.schema(FIRST_SCHEMA).parquet(f"{base}/{table}").select(*FEED_COLUMNS)


def _corrected(events: DataFrame, corrections: DataFrame) -> DataFrame:
    smallest = corrections.groupBy("event_id").agg(F.min_by(F.struct(*FEED_COLUMNS), F.col("feed_offset")).alias("corrected"))
    own = F.struct(*FEED_COLUMNS)
    return events.join(smallest, "event_id", "left").select(F.coalesce("corrected", own).alias("e")).select("e.*")


def _first_delivery_stream(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    return spark.readStream.schema(FIRST_SCHEMA).parquet(f"{ingest(spark, data_dir, root)}/first_deliveries")


def _valid(df: DataFrame) -> Column:
    return in_bounds(F.col("timestamp"), LOG_START, LOG_END) & known_behavior(F.col("behavior_type"))


def run_update_aggregate(spark: SparkSession, data_dir: str, name: str, root: str | None,
                         build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``build(first-delivery stream)`` (a streaming aggregate) in update mode to a change log.

    Returns the change log as a static DataFrame: every version of every updated group.
    """
    base = job_dir(spark, name, data_dir, root)
    log = f"{base}/changes"
    aggregated = build(_first_delivery_stream(spark, data_dir, root))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    run_to_end(aggregated, write_batch, f"{base}/checkpoint")
    schema = StructType(aggregated.schema.fields + [StructField("batch_id", LongType())])
    if not _is_dir(spark, log):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log)


_BOUNDS = (LOG_START, LOG_END)


def _local_window_start(seconds: Column, size: int) -> Column:
    """Start of the epoch-aligned window of ``size`` seconds holding ``seconds``, as local time."""
    return epoch_to_local(seconds - F.pmod(seconds, F.lit(size)), LOCAL_TZ, _BOUNDS)


def stream_event_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The exactly-once table of first deliveries that pass cleaning, one row per event."""
    return first_delivery_table(spark, data_dir, root, "events").select(
        "event_id", "feed_offset", "arrival_ts", "user_id", "item_id", "category_id", "behavior_type", "timestamp")


def stream_hourly_behavior_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Events per local event-time hour and behaviour, late events counted in their own hour."""
    def build(stream):
        return (stream.where(_valid(stream))
                .groupBy(_local_window_start(F.col("timestamp"), 3600).alias("window_start"), "behavior_type")
                .agg(F.count(F.lit(1)).alias("events")))
    log = run_update_aggregate(spark, data_dir, "stream_hourly_behavior_counts", root, build)
    return (log.groupBy("window_start", "behavior_type").agg(F.max("events").alias("events"))
            .orderBy("window_start", "behavior_type"))


def stream_daily_active_users(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Exact daily active users, events and buyers per local event date.

    The streaming state is one group per (date, user), the least state an exact distinct
    count can keep; the per-date counts are taken over the reduced change log.
    """
    def build(stream):
        return (stream.where(_valid(stream))
                .groupBy(local_calendar(F.col("timestamp"), LOCAL_TZ, _BOUNDS)["date"].alias("date"), "user_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.max((F.col("behavior_type") == F.lit(BUY)).cast("int")).alias("bought")))
    log = run_update_aggregate(spark, data_dir, "stream_daily_active_users", root, build)
    per_user = log.groupBy("date", "user_id").agg(F.max("events").alias("events"), F.max("bought").alias("bought"))
    return (per_user.groupBy("date").agg(
        F.count("user_id").alias("dau"),
        F.sum("events").cast("long").alias("events"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("bought") == 1)).alias("buyers"),
    ).orderBy("date"))


def stream_user_sessions(spark: SparkSession, data_dir: str, root: str | None = None, gap: int = 1800) -> DataFrame:
    """Sessions per known user on event time, split by more than ``gap`` seconds of inactivity.

    The stream keeps one aggregate per (user, ``gap``-second slot); two events in one slot are
    within the gap, so sessions are the runs of slots whose neighbours are at most ``gap``
    apart, found by a window over each user's slots (bounded by the log span / gap).
    """
    def build(stream):
        slot = F.floor(F.col("timestamp") / F.lit(gap)).alias("slot")
        return (stream.where(_valid(stream) & F.col("user_id").isNotNull()).groupBy("user_id", slot)
                .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                     F.count(F.lit(1)).alias("events"),
                     F.count_if(F.col("behavior_type") == F.lit(BUY)).alias("buys")))
    log = run_update_aggregate(spark, data_dir, "stream_user_sessions", root, build)
    slots = log.groupBy("user_id", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.max("events").alias("events"), F.max("buys").alias("buys"))
    return (with_session_start(slots, gap).groupBy("user_id", "session_start").agg(
        F.max("last_ts").alias("session_end"), F.sum("events").cast("long").alias("events"),
        F.sum("buys").cast("long").alias("buys")))


def with_session_start(slots: DataFrame, gap: int) -> DataFrame:
    """``slots`` (user_id, slot, first_ts, last_ts) with the first timestamp of the session each belongs to."""
    by_user = Window.partitionBy("user_id").orderBy("slot")
    prev_end = F.lag("last_ts").over(by_user)
    starts = prev_end.isNull() | (F.col("first_ts") - prev_end > F.lit(gap))
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (slots.withColumn("_start", F.when(starts, F.col("first_ts")))
            .withColumn("session_start", F.last("_start", ignorenulls=True).over(running)).drop("_start"))


def _lag_seconds() -> Column:
    return (F.unix_micros(F.col("arrival_ts")) - F.col("timestamp") * 1000000) / F.lit(1e6)


def stream_arrival_lag(spark: SparkSession, data_dir: str, root: str | None = None,
                       late_after: int = 600) -> DataFrame:
    """Per local arrival day: first deliveries, those more than ``late_after`` seconds late, max lag.

    If an earlier delivery of a counted event is found late, the event moves to that delivery's day with
    its lag. The days that such events leave or reach are counted again from the corrected table.
    """
    day = instant_to_local(F.col("arrival_ts")).cast("date").alias("arrival_date")

    def build(events):
        return (events.where(in_bounds(F.col("timestamp"))).groupBy(day)
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.count_if(_lag_seconds() > F.lit(late_after)).alias("late_messages"),
                     F.max(_lag_seconds()).alias("max_lag_seconds")))
    log = run_update_aggregate(spark, data_dir, "stream_arrival_lag", root, build)
    days = log.groupBy("arrival_date").agg(
        F.max("messages").alias("messages"), F.max("late_messages").alias("late_messages"),
        F.max("max_lag_seconds").alias("max_lag_seconds"))
    base = job_dir(spark, "stream_ingest", data_dir, root)
    corrections = _ingested(spark, base, "corrections")
    if not corrections.isEmpty():
        written = _ingested(spark, base, "first_deliveries")
        moved = written.join(corrections, "event_id", "left_semi").unionByName(corrections).select(day).distinct()
        events = _corrected(written, corrections).withColumn("arrival_date", day).join(moved, "arrival_date", "left_semi")
        days = days.join(moved, "arrival_date", "left_anti").unionByName(build(events.drop("arrival_date")))
    return days.orderBy("arrival_date")


def stream_late_events(spark: SparkSession, data_dir: str, root: str | None = None, max_lag: int = 3600) -> DataFrame:
    """First deliveries that arrived more than ``max_lag`` seconds after their event time."""
    table = first_delivery_table(spark, data_dir, root)
    return (table.where(in_bounds(F.col("timestamp")))
            .select("event_id", "user_id", "behavior_type", "timestamp", "arrival_ts", _lag_seconds().alias("lag_seconds"))
            .where(F.col("lag_seconds") > F.lit(max_lag)))


def stream_sliding_top_items(spark: SparkSession, data_dir: str, root: str | None = None,
                             size: int = 3600, slide: int = 900, n: int = 3) -> DataFrame:
    """Top ``n`` items by purchases in sliding event-time windows of ``size`` every ``slide`` seconds.

    Each purchase is counted in the ``size / slide`` windows holding it: the streaming state
    is one count per (window start, item).
    """
    copies = size // slide

    def build(stream):
        buys = stream.where(_valid(stream) & (F.col("behavior_type") == F.lit(BUY)) & F.col("item_id").isNotNull())
        first = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(slide))
        starts = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        exploded = buys.select("item_id", first.alias("_last"), starts.alias("_k"))
        start = F.col("_last") - F.col("_k") * F.lit(slide)
        return exploded.groupBy(start.alias("start_s"), "item_id").agg(F.count(F.lit(1)).alias("buys"))
    log = run_update_aggregate(spark, data_dir, "stream_sliding_top_items", root, build)
    counts = log.groupBy("start_s", "item_id").agg(F.max("buys").alias("buys"))
    w = Window.partitionBy("start_s").orderBy(F.col("buys").desc(), F.col("item_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
    return (ranked.select(epoch_to_local(F.col("start_s"), LOCAL_TZ, _BOUNDS).alias("window_start"), "rank",
                          "item_id", "buys")
            .orderBy("window_start", "rank"))


def stream_running_funnel(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Users per behaviour stage over the deduplicated feed, with overall and step rates.

    The streaming state is one group per (behaviour, user); the funnel is taken over it.
    """
    def build(stream):
        return stream.where(_valid(stream)).groupBy("behavior_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    log = run_update_aggregate(spark, data_dir, "stream_running_funnel", root, build)
    return stage_funnel(log.select("behavior_type", "user_id"), (), BEHAVIORS).orderBy("step")


def stream_cart_reminders(spark: SparkSession, data_dir: str, root: str | None = None, wait: int = 86400) -> DataFrame:
    """Carts that were neither bought nor renewed within ``wait`` seconds, once that time has passed.

    The streaming state holds the seconds in which a known user carted or bought an item, and
    the latest time of all events in one more group. Reminders are found over them, so a
    purchase that arrives late still cancels its reminder.
    """
    ids = ("user_id", "item_id", "second")

    def build(stream):
        counts = (F.col("behavior_type").isin(CART, BUY) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        keys = zip(ids, ("user_id", "item_id", "timestamp"), strict=True)
        return (stream.where(_valid(stream)).groupBy(*[F.when(counts, F.col(c)).alias(name) for name, c in keys])
                .agg(F.max("timestamp").alias("latest"),
                     F.max(F.col("behavior_type") == F.lit(CART)).alias("cart"),
                     F.max(F.col("behavior_type") == F.lit(BUY)).alias("buy")))
    log = run_update_aggregate(spark, data_dir, "stream_cart_reminders", root, build)
    now = log.select(F.max("latest")).scalar()
    steps = log.where("second is not null").groupBy(*ids).agg(F.max("cart").alias("cart"), F.max("buy").alias("buy"))
    backwards = Window.partitionBy("user_id", "item_id").orderBy(F.col("second").desc())
    next_buy = F.last(F.when(F.col("buy"), F.col("second")), ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_cart = F.last(F.when(F.col("cart"), F.col("second")), ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, -1))
    remind_at = F.col("second") + F.lit(wait)
    done = F.coalesce(F.least(next_buy, next_cart) <= remind_at, F.lit(False))
    return (steps.withColumn("done", done).where(F.col("cart") & ~F.col("done") & (remind_at <= now))
            .select("user_id", "item_id", F.col("second").alias("cart_ts"), remind_at.alias("remind_at")))


_FIRST_CTE = """
WITH first AS (SELECT * FROM event_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY feed_offset) = 1),
valid AS (SELECT *, make_timestamp(("timestamp" + 28800) * 1000000) AS lt FROM first
          WHERE "timestamp" BETWEEN 1509465600 AND 1514764800 AND behavior_type IN ('pv', 'cart', 'fav', 'buy')),
inb AS (SELECT *, (epoch_us(arrival_ts) - "timestamp" * 1000000) / 1e6 AS lag_seconds FROM first
        WHERE "timestamp" BETWEEN 1509465600 AND 1514764800)
"""

STREAM_EVENT_INGEST_SQL = _FIRST_CTE + """
SELECT event_id, feed_offset, arrival_ts, user_id, item_id, category_id, behavior_type, "timestamp" FROM valid
"""

STREAM_HOURLY_BEHAVIOR_COUNTS_SQL = _FIRST_CTE + """
SELECT date_trunc('hour', lt) AS window_start, behavior_type, count(*) AS events FROM valid
GROUP BY 1, 2 ORDER BY 1, 2
"""

STREAM_DAILY_ACTIVE_USERS_SQL = _FIRST_CTE + """
SELECT CAST(lt AS DATE) AS date, count(DISTINCT user_id) AS dau, count(*) AS events,
       count(DISTINCT user_id) FILTER (WHERE behavior_type = 'buy') AS buyers
FROM valid GROUP BY 1 ORDER BY 1
"""

STREAM_USER_SESSIONS_SQL = _FIRST_CTE + """
, k AS (SELECT user_id, behavior_type, "timestamp" FROM valid WHERE user_id IS NOT NULL),
d AS (SELECT DISTINCT user_id, "timestamp" FROM k),
m AS (SELECT user_id, "timestamp",
             CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") <= 1800
                  THEN 0 ELSE 1 END AS brk FROM d),
s AS (SELECT user_id, "timestamp", sum(brk) OVER (PARTITION BY user_id ORDER BY "timestamp") AS sid FROM m)
SELECT k.user_id, min(k."timestamp") AS session_start, max(k."timestamp") AS session_end, count(*) AS events,
       count(*) FILTER (WHERE k.behavior_type = 'buy') AS buys
FROM k JOIN s USING (user_id, "timestamp") GROUP BY k.user_id, s.sid ORDER BY 1, 2
"""

STREAM_ARRIVAL_LAG_SQL = _FIRST_CTE + """
SELECT CAST(make_timestamp(epoch_us(arrival_ts) + 28800000000) AS DATE) AS arrival_date, count(*) AS messages,
       count(*) FILTER (WHERE lag_seconds > 600) AS late_messages, max(lag_seconds) AS max_lag_seconds
FROM inb GROUP BY 1 ORDER BY 1
"""

STREAM_LATE_EVENTS_SQL = _FIRST_CTE + """
SELECT event_id, user_id, behavior_type, "timestamp", arrival_ts, lag_seconds FROM inb
WHERE lag_seconds > 3600 ORDER BY event_id
"""

STREAM_SLIDING_TOP_ITEMS_SQL = _FIRST_CTE + """
, b AS (SELECT item_id, "timestamp" FROM valid WHERE behavior_type = 'buy' AND item_id IS NOT NULL),
w AS (SELECT item_id, ("timestamp" - ("timestamp" % 900)) - k * 900 AS s FROM b, range(4) AS r(k)),
c AS (SELECT s, item_id, count(*) AS buys FROM w GROUP BY 1, 2)
SELECT make_timestamp((s + 28800) * 1000000) AS window_start, rank, item_id, buys FROM (
  SELECT *, row_number() OVER (PARTITION BY s ORDER BY buys DESC, item_id)::INTEGER AS rank FROM c
) WHERE rank <= 3 ORDER BY 1, 2
"""

STREAM_RUNNING_FUNNEL_SQL = _FIRST_CTE + """
, per_stage AS (
  SELECT s.step::INTEGER AS step, s.behavior_type,
         (SELECT count(DISTINCT [user_id]) FROM valid e WHERE e.behavior_type = s.behavior_type)::BIGINT AS users
  FROM (VALUES (1, 'pv'), (2, 'cart'), (3, 'fav'), (4, 'buy')) AS s(step, behavior_type)
)
SELECT step, behavior_type, users,
       users::DOUBLE / nullif(first_value(users) OVER (ORDER BY step), 0) * 100 AS overall_rate,
       users::DOUBLE / nullif(lag(users) OVER (ORDER BY step), 0) * 100 AS step_rate
FROM per_stage ORDER BY step
"""

STREAM_CART_REMINDERS_SQL = _FIRST_CTE + """
SELECT DISTINCT user_id, item_id, "timestamp" AS cart_ts, "timestamp" + 86400 AS remind_at
FROM valid c
WHERE behavior_type = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL
  AND "timestamp" + 86400 <= (SELECT max("timestamp") FROM valid)
  AND NOT EXISTS (SELECT 1 FROM valid b WHERE b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior_type = 'buy'
                  AND b."timestamp" >= c."timestamp" AND b."timestamp" <= c."timestamp" + 86400)
  AND NOT EXISTS (SELECT 1 FROM valid d WHERE d.user_id = c.user_id AND d.item_id = c.item_id AND d.behavior_type = 'cart'
                  AND d."timestamp" > c."timestamp" AND d."timestamp" <= c."timestamp" + 86400)
"""

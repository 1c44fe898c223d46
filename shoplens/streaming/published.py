"""Results of the event feed that are handed on once and never changed afterwards.

They serve systems that cannot take corrections, such as billing or reports that were already sent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from shoplens.checkpoints import staged
from shoplens.constants import BUY, LOCAL_TZ, LOG_END, LOG_START, PV
from shoplens.functions.rates import pct
from shoplens.functions.time import instant_to_local, local_calendar
from shoplens.operators.cleaning import valid_event
from shoplens.plans.storage import job_dir
from shoplens.streaming.feed import _FIRST_CTE, FEED_COLUMNS, _is_dir, deliveries, first_delivery_table, run_to_end, with_session_start

_LONGS = lambda *names: StructType([StructField(name, LongType()) for name in names])
SLOT_SCHEMA = _LONGS("user_id", "slot", "first_ts", "last_ts", "events", "buys")
SESSION_SCHEMA = _LONGS("user_id", "session_start", "session_end", "events", "buys")
VERSION_SCHEMA = StructType([StructField("date", DateType()), StructField("dau", LongType()), StructField("total_actions", LongType()),
                             StructField("pv", LongType()), StructField("buy", LongType()), StructField("pv_to_buy", DoubleType()),
                             StructField("as_of", DateType())])


def stream_closed_sessions(spark: SparkSession, data_dir: str, root: str | None = None, gap: int = 1800,
                           max_lag: int = 3600) -> DataFrame:
    """``(user_id, session_start, session_end, events, buys)`` of every session that is over.

    An event that arrives more than ``max_lag`` seconds after it happened joins no session and is written to the table
    ``late_events``. So a session is over once any delivery has arrived more than ``gap + max_lag`` seconds after its
    last event. It is then written to ``closed_sessions`` and never changes. Events of feed files found so late
    that their session may be closed are late events too.

    A micro-batch reads the sessions that the one before left open, adds its new events, and writes what it closes
    and what it leaves open to partitions of its own. Its cost follows the open sessions, and one that is repeated after
    a stop writes the same again.
    """
    base = job_dir(spark, "stream_closed_sessions", data_dir, root)
    slot = F.floor(F.col("timestamp") / F.lit(gap)).alias("slot")
    micros = lambda column: F.unix_micros(F.col(column))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def write(table: DataFrame, name: str) -> None:
            table.write.mode("overwrite").parquet(f"{base}/{name}/batch_id={batch_id}")

        def of_last_batch(name: str, schema: StructType) -> DataFrame:
            path = f"{base}/{name}/batch_id={batch_id - 1}"
            return spark.read.schema(schema).parquet(path) if batch_id else spark.createDataFrame([], schema)

        with staged(batch) as rows:
            before = of_last_batch("clock", _LONGS("now")).agg(F.max("now")).first()[0]
            now = rows.agg(F.max(micros("last_arrival"))).first()[0]
            now = max(now or 0, before or 0)
            events = rows.where(F.col("fresh") & valid_event(rows) & F.col("user_id").isNotNull())
            latest = F.greatest(micros("arrival_ts"), F.lit(before or 0))
            is_late = latest - F.col("timestamp") * 1_000_000 > max_lag * 1_000_000
            write(events.where(is_late).select(*FEED_COLUMNS), "late_events")
            added = events.where(~is_late).groupBy("user_id", slot).agg(
                F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.count("*").alias("events"),
                F.count_if(F.col("behavior_type") == BUY).alias("buys"))
            slots = of_last_batch("open_sessions", SLOT_SCHEMA).unionByName(added).groupBy("user_id", "slot").agg(
                F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("events").alias("events"),
                F.sum("buys").alias("buys"))
            session_end = F.max("last_ts").over(Window.partitionBy("user_id", "session_start"))
            marked = with_session_start(slots, gap).withColumn("session_end", session_end)
            with staged(marked.withColumn("over", now - F.col("session_end") * 1_000_000 > (gap + max_lag) * 1_000_000)) as sessions:
                write(sessions.where("over").groupBy("user_id", "session_start", "session_end").agg(
                    F.sum("events").alias("events"), F.sum("buys").alias("buys")), "closed_sessions")
                write(sessions.where("not over").select(*SLOT_SCHEMA.names), "open_sessions")
            write(spark.createDataFrame([(now,)], _LONGS("now")), "clock")

    run_to_end(deliveries(spark, data_dir), write_batch, f"{base}/checkpoint")
    if not _is_dir(spark, f"{base}/closed_sessions"):
        return spark.createDataFrame([], SESSION_SCHEMA)
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{base}/closed_sessions").select(*SESSION_SCHEMA.names)


def daily_metrics_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each day's figures as they were known at the end of every day on which events of it arrived.

    ``(date, as_of, dau, total_actions, pv, buy, pv_to_buy)``. Versions are kept in a table with a partition for each
    day of arrival. Only the latest day, on which more may still arrive, and those after it are written; older
    versions stay as they were reported.

    A user counts for a date from the day on which their first event of that date arrived, so exact distinct
    users are running sums over days of arrival.
    """
    path = f"{job_dir(spark, 'daily_metrics_versions', data_dir, root)}/versions"
    events = first_delivery_table(spark, data_dir, root, "events").select(
        local_calendar(F.col("timestamp"), LOCAL_TZ, (LOG_START, LOG_END))["date"].alias("date"),
        instant_to_local(F.col("arrival_ts")).cast("date").alias("as_of"), "user_id", "behavior_type")
    by_user = events.groupBy("date", "user_id", "as_of").agg(
        F.count("*").alias("total_actions"), *(F.count_if(F.col("behavior_type") == b).alias(b) for b in (PV, BUY)))
    first = F.row_number().over(Window.partitionBy("date", "user_id").orderBy("as_of")) == 1
    arrived = by_user.withColumn("dau", (first & F.col("user_id").isNotNull()).cast("long"))
    sums = ["dau", "total_actions", PV, BUY]
    so_far = Window.partitionBy("date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    versions = arrived.groupBy("date", "as_of").agg(*(F.sum(c).alias(c) for c in sums)).select(
        "date", "as_of", *(F.sum(c).over(so_far).alias(c) for c in sums)).withColumn("pv_to_buy", pct(F.col(BUY), F.col(PV)))
    if _is_dir(spark, path):
        written = spark.read.schema(VERSION_SCHEMA).parquet(path).agg(F.max("as_of")).first()[0]
        versions = versions.where(F.col("as_of") >= F.lit(written))
    (versions.select(*VERSION_SCHEMA.names).repartition("as_of").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path))
    return spark.read.schema(VERSION_SCHEMA).parquet(path).select("date", "as_of", *sums, "pv_to_buy")


STREAM_CLOSED_SESSIONS_SQL = _FIRST_CTE + """
, k AS (SELECT user_id, behavior_type, "timestamp" AS ts FROM valid
        WHERE user_id IS NOT NULL AND epoch_us(arrival_ts) - "timestamp" * 1000000 <= 3600000000),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS brk FROM k),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(*) FILTER (WHERE behavior_type = 'buy') AS buys
FROM s GROUP BY user_id, sid HAVING (SELECT max(epoch_us(arrival_ts)) FROM event_feed) - max(ts) * 1000000 > 5400000000
"""

DAILY_METRICS_VERSIONS_SQL = _FIRST_CTE + """
, e AS (SELECT CAST(lt AS DATE) AS date, CAST(make_timestamp(epoch_us(arrival_ts) + 28800000000) AS DATE) AS day, user_id, behavior_type
        FROM valid),
v AS (SELECT DISTINCT date, day AS as_of FROM e)
SELECT v.date, as_of, count(DISTINCT user_id) AS dau, count(*) AS total_actions, count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy,
       (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE / nullif(count(*) FILTER (WHERE behavior_type = 'pv'), 0) * 100 AS pv_to_buy
FROM v JOIN e ON e.date = v.date AND e.day <= as_of GROUP BY 1, 2
"""

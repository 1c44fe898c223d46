"""Data quality checks on the raw behaviour log: rule counts, bad values, repeats and bots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.constants import EVENT_COLUMNS, LOG_END, LOG_START, PV
from shoplens.functions.rates import pct
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE, in_bounds, known_behavior

#: Stored bytes of the log for each task that groups or sorts events: about a million events.
TASK_BYTES = 8 << 20

QUALITY_RULES = ("null_user_id", "null_item_id", "null_category_id", "null_behavior_type", "null_timestamp",
                 "unknown_behavior_type", "timestamp_out_of_range", "repeated_row", "kept", "total")


def event_tasks(spark: SparkSession, total_bytes: int) -> int:
    """Tasks among which to deal a stored log of ``total_bytes``, so that what one task groups or sorts stays small."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), total_bytes // TASK_BYTES)


def event_copies(events: DataFrame, tasks: int | None, *more: Column) -> DataFrame:
    """Distinct events, NULL equal to NULL, with their ``copies``; grouped by ``more`` too.

    Most events occur once, so they are dealt to ``tasks`` by value before they are grouped and not before and after.
    """
    dealt = events.repartition(tasks, *EVENT_COLUMNS) if tasks else events
    return dealt.groupBy(*EVENT_COLUMNS, *more).agg(F.count(F.lit(1)).alias("copies"))


def event_quality_summary(raw: DataFrame, start: int = LOG_START, end: int = LOG_END, tasks: int | None = None) -> DataFrame:
    """``(rule, rows)``: rows of the raw log breaking each rule, plus kept and total rows.

    The log is first grouped on all five columns (see :func:`event_copies`), so repeated rows are
    counted from group sizes and every other rule is a weighted sum over the groups; one
    shuffle serves all ten figures.
    """
    groups = event_copies(raw, tasks)
    n = F.col("copies")
    bt, ts = F.col("behavior_type"), F.col("timestamp")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    sums = groups.agg(
        weighted(F.col("user_id").isNull()).alias("null_user_id"),
        weighted(F.col("item_id").isNull()).alias("null_item_id"),
        weighted(F.col("category_id").isNull()).alias("null_category_id"),
        weighted(bt.isNull()).alias("null_behavior_type"),
        weighted(ts.isNull()).alias("null_timestamp"),
        weighted(bt.isNotNull() & ~known_behavior(bt)).alias("unknown_behavior_type"),
        weighted(ts.isNotNull() & ~in_bounds(ts, start, end)).alias("timestamp_out_of_range"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("repeated_row"),
        weighted(in_bounds(ts, start, end) & known_behavior(bt)).alias("kept"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total"),
    )
    rows = [F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows")) for r in QUALITY_RULES]
    return sums.select(F.inline(F.array(*rows)))


def invalid_behavior_values(raw: DataFrame) -> DataFrame:
    """Each rejected behaviour value exactly as logged (NULL is one value), with its row count."""
    bt = F.col("behavior_type")
    return (raw.where(bt.isNull() | ~known_behavior(bt)).groupBy("behavior_type")
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("behavior_type").asc_nulls_last()))


def duplicate_event_rows(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw rows logged more than once (all five columns equal, NULL equal to NULL), with copies."""
    return event_copies(raw, tasks).where(F.col("copies") > 1)


def bot_users(events: DataFrame, max_daily_events: int = 1000) -> DataFrame:
    """Users with more than ``max_daily_events`` events on some local day.

    Counts are taken per (user, day) first, so a crawler's burst collapses to one row per
    day before the per-user aggregate.
    """
    daily = (events.where(F.col("user_id").isNotNull()).groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("behavior_type") == F.lit(PV)).alias("pv")))
    per_user = daily.groupBy("user_id").agg(
        F.count_if(F.col("n") > F.lit(max_daily_events)).alias("flagged_days"),
        F.max("n").alias("peak_events"),
        F.sum("n").alias("total_events"),
        F.sum("pv").alias("_pv"),
    ).where(F.col("flagged_days") > 0)
    return per_user.select("user_id", "flagged_days", "peak_events", "total_events",
                           pct(F.col("_pv"), F.col("total_events")).alias("pv_share")).orderBy("user_id")


def repair_categories(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Events with each item's most frequent category, ties going to the smallest id.

    Events of unknown items keep theirs. Only items logged under several categories, or
    sometimes under none, are joined: all other events are right as they are.
    """
    counts = events.where(F.col("item_id").isNotNull()).groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct(F.col("category_id").isNull(), -F.col("n"), F.col("category_id"))
    repairs = (counts.groupBy("item_id").agg(F.min_by("category_id", rank).alias("_usual"), F.count(F.lit(1)).alias("kinds"))
               .where("kinds > 1").select("item_id", "_usual"))
    dealt = events.repartition(tasks, "item_id") if tasks else events
    return (dealt.join(repairs, "item_id", "left")
            .withColumn("category_id", F.coalesce("_usual", "category_id")).select(*events.columns))


def judge_events(events: DataFrame, max_daily_events: int = 1000, tasks: int | None = None) -> DataFrame:
    """Distinct events with repaired categories, how often each was logged, and whether a crawler made it.

    Crawlers are the users of :func:`bot_users`. There is at most one for every ``max_daily_events`` events, so
    their list is sent to all tasks.
    """
    crawlers = bot_users(events, max_daily_events).select("user_id", F.lit(True).alias("_crawler"))
    repaired = repair_categories(events.select(*EVENT_COLUMNS), tasks).join(F.broadcast(crawlers), "user_id", "left")
    return event_copies(repaired, tasks, F.coalesce("_crawler", F.lit(False)).alias("crawler"))


TRUSTED_EVENTS_SQL = CLEAN_EVENTS_CTE + """
, c AS (SELECT item_id, category_id, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category_id) AS place
        FROM events WHERE item_id IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2),
bots AS (SELECT DISTINCT user_id FROM (SELECT user_id FROM events WHERE user_id IS NOT NULL
                                       GROUP BY user_id, date HAVING count(*) > 1000))
SELECT DISTINCT user_id, e.item_id, CASE WHEN e.item_id IS NULL THEN e.category_id ELSE c.category_id END AS category_id,
       behavior_type, "timestamp"
FROM events e LEFT JOIN c ON c.item_id = e.item_id AND place = 1
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM bots)
"""

EVENT_QUALITY_SUMMARY_SQL = """
WITH s AS (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         count(*) FILTER (WHERE item_id IS NULL) AS null_item_id,
         count(*) FILTER (WHERE category_id IS NULL) AS null_category_id,
         count(*) FILTER (WHERE behavior_type IS NULL) AS null_behavior_type,
         count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
         count(*) FILTER (WHERE behavior_type IS NOT NULL AND behavior_type NOT IN ('pv', 'cart', 'fav', 'buy'))
           AS unknown_behavior_type,
         count(*) FILTER (WHERE "timestamp" IS NOT NULL AND "timestamp" NOT BETWEEN 1509465600 AND 1514764800)
           AS timestamp_out_of_range,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM behavior_log)) AS repeated_row,
         count(*) FILTER (WHERE "timestamp" BETWEEN 1509465600 AND 1514764800
                          AND behavior_type IN ('pv', 'cart', 'fav', 'buy')) AS kept,
         count(*) AS total
  FROM behavior_log
)
SELECT rule, rows::BIGINT AS rows FROM s UNPIVOT (rows FOR rule IN (
  null_user_id, null_item_id, null_category_id, null_behavior_type, null_timestamp,
  unknown_behavior_type, timestamp_out_of_range, repeated_row, kept, total))
"""

INVALID_BEHAVIOR_VALUES_SQL = """
SELECT behavior_type, count(*) AS rows FROM behavior_log
WHERE behavior_type IS NULL OR behavior_type NOT IN ('pv', 'cart', 'fav', 'buy')
GROUP BY behavior_type ORDER BY rows DESC, behavior_type NULLS LAST
"""

DUPLICATE_EVENT_ROWS_SQL = """
SELECT user_id, item_id, category_id, behavior_type, "timestamp", count(*) AS copies
FROM behavior_log GROUP BY ALL HAVING count(*) > 1
"""

BOT_USERS_SQL = CLEAN_EVENTS_CTE + """
, daily AS (SELECT user_id, date, count(*) AS n, count(*) FILTER (WHERE behavior_type = 'pv') AS pv
            FROM events WHERE user_id IS NOT NULL GROUP BY user_id, date)
SELECT user_id, count(*) FILTER (WHERE n > 1000) AS flagged_days, max(n) AS peak_events,
       sum(n)::BIGINT AS total_events, sum(pv)::DOUBLE / sum(n) * 100 AS pv_share
FROM daily GROUP BY user_id HAVING count(*) FILTER (WHERE n > 1000) > 0 ORDER BY user_id
"""

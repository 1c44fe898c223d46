"""Figures over spans of days: reach of any date range, items' categories over time, waits until the next purchase.

All of them first reduce the log to one row per user or item and day, of which there are at most as
many as the log has days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.constants import BUY
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE


def reach_steps(events: DataFrame) -> DataFrame:
    """``(previous_date, date, users, buyers)``: known users active on ``date`` and last before on ``previous_date``.

    A user counts in a range of days through the first active day in it, which is the one whose
    previous active day lies before the range. So exact distinct users of every range are sums over
    this table, which is no longer than the square of the log's days. ``buyers`` has the same for purchases.
    """
    known = events.where("user_id is not null")

    def steps(rows: DataFrame, count: str) -> DataFrame:
        before = F.lag("date").over(Window.partitionBy("user_id").orderBy("date")).alias("previous_date")
        return rows.select("user_id", "date").distinct().select("date", before).groupBy("previous_date", "date").agg(
            F.count("*").alias(count))

    both = steps(known, "users").unionByName(steps(known.where(F.col("behavior_type") == BUY), "buyers"), allowMissingColumns=True)
    return both.groupBy("previous_date", "date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("users", "buyers")))


def reach_of_ranges(steps: DataFrame) -> DataFrame:
    """``(from_date, to_date, users, buyers)`` for every range between the first and last date of :func:`reach_steps`."""
    bounds = steps.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    ranges = bounds.where("first is not null").select("last", F.explode(F.sequence("first", "last")).alias("from_date")).select(
        "from_date", F.explode(F.sequence("from_date", "last")).alias("to_date"))
    # Each step counts in the ranges that begin after the previous date and reach the date.
    begins = F.sequence(F.coalesce(F.date_add("previous_date", 1), bounds.select("first").scalar()), F.col("date"))
    counted = steps.select(F.explode(begins).alias("from_date"), F.col("date").alias("to_date"), "users", "buyers")
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.unionByName(counted, allowMissingColumns=True).groupBy("from_date", "to_date").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("users", "buyers"))).select(
        "from_date", "to_date", *(F.sum(c).over(so_far).alias(c) for c in ("users", "buyers")))


def item_category_history(events: DataFrame) -> DataFrame:
    """``(item_id, category_id, valid_from, valid_to, events, mismatches)``: periods in which an item had a category.

    An item's category on a day is the one most of its events of that day carry, ties to the smallest id. A period
    lasts until the day before another category takes over; the last one is open. ``mismatches`` counts the
    period's events with another category or none. Events before an item's first known category are left out.

    Runs on counts per item, day and category, so the log's most frequent item is no heavier than others.
    """
    counts = events.where("item_id is not null").groupBy("item_id", "date", "category_id").agg(F.count("*").alias("n"))
    best = Window.partitionBy("item_id", "date").orderBy(F.col("category_id").isNull(), F.desc("n"), "category_id")
    daily = counts.withColumn("best", F.first("category_id").over(best)).withColumn("day", F.unix_date("date"))
    by_day = Window.partitionBy("item_id").orderBy("day")
    before, until_now = (by_day.rangeBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    changes = ~F.col("best").eqNullSafe(F.last("best", ignorenulls=True).over(before)) & F.col("best").isNotNull()
    marked = daily.withColumn("change", F.when(changes, F.struct(F.col("date").alias("valid_from"), "best")))
    periods = marked.withColumn("period", F.last("change", ignorenulls=True).over(until_now)).where("period is not null")
    other = ~F.col("category_id").eqNullSafe(F.col("period.best"))
    found = periods.groupBy("item_id", "period").agg(
        F.sum("n").alias("events"), F.coalesce(F.sum(F.when(other, F.col("n"))), F.lit(0)).alias("mismatches"))
    following = F.lead("period.valid_from").over(Window.partitionBy("item_id").orderBy("period.valid_from"))
    return found.select("item_id", F.col("period.best").alias("category_id"), "period.valid_from",
                        F.date_sub(following, 1).alias("valid_to"), "events", "mismatches")


def repurchase_survival(events: DataFrame) -> DataFrame:
    """``(day_n, at_risk, returned, share_waiting)``: how long buyers wait until they buy on another day.

    Buyers who have not bought again count as waiting up to the log's last day (Kaplan-Meier estimate), so the
    share is not biased by those whose first purchase was recent.
    """
    known = events.where("user_id is not null")
    last_date = known.agg(F.max("date")).scalar()
    in_order = Window.partitionBy("user_id").orderBy("date")
    days = known.where(F.col("behavior_type") == BUY).select("user_id", "date").distinct()
    firsts = days.select("date", F.lead("date").over(in_order).alias("next"), F.row_number().over(in_order).alias("n")).where("n = 1")
    waits = firsts.groupBy(F.date_diff(F.coalesce("next", last_date), "date").alias("day_n")).agg(
        F.count("next").alias("returned"), F.count("*").alias("ended"))
    # From here on there is one row per day of the log at most.
    every = waits.agg(F.max("day_n").alias("longest")).where("longest > 0").select(F.explode(F.sequence(F.lit(1), "longest")).alias("day_n"))
    rows = every.join(waits, "day_n", "left").select("day_n", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("returned", "ended")))
    by_day = Window.orderBy("day_n")
    rows = rows.withColumn("at_risk", F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    waiting = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("day_n", "at_risk", "returned", (100 * waiting).alias("share_waiting"))


def buyer_value_scores(events: DataFrame, groups: int = 5) -> DataFrame:
    """``(user_id, recency_days, purchases, recency_score, frequency_score)`` of every known buyer.

    Scores run from 1 to ``groups`` by the share of buyers who do worse, so equal buyers score alike. The shares
    come from histograms, which have few rows however many buyers there are.
    """
    known = events.where("user_id is not null")
    last_date = known.agg(F.max("date")).scalar()
    buyers = known.where(F.col("behavior_type") == BUY).groupBy("user_id").agg(
        F.date_diff(last_date, F.max("date")).alias("recency_days"), F.count("*").alias("purchases"))

    def scores(column: str, worst_first: Column, name: str) -> DataFrame:
        worse = F.sum("n").over(Window.orderBy(worst_first).rowsBetween(Window.unboundedPreceding, -1))
        total = F.sum("n").over(Window.partitionBy(F.lit(1)))
        return buyers.groupBy(column).agg(F.count("*").alias("n")).select(
            column, (1 + F.floor(groups * F.coalesce(worse, F.lit(0)) / total)).cast("int").alias(name))

    return (buyers.join(scores("recency_days", F.desc("recency_days"), "recency_score"), "recency_days")
            .join(scores("purchases", F.asc("purchases"), "frequency_score"), "purchases")
            .select("user_id", "recency_days", "purchases", "recency_score", "frequency_score"))


DATE_RANGE_REACH_SQL = CLEAN_EVENTS_CTE + """
, k AS (SELECT DISTINCT user_id, date, behavior_type = 'buy' AS buy FROM events WHERE user_id IS NOT NULL),
d AS (SELECT CAST(unnest(range(min(date), max(date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM k)
SELECT f.day AS from_date, t.day AS to_date, count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (WHERE buy) AS buyers
FROM d f JOIN d t ON f.day <= t.day LEFT JOIN k ON k.date BETWEEN f.day AND t.day GROUP BY 1, 2
"""

ITEM_CATEGORY_HISTORY_SQL = CLEAN_EVENTS_CTE + """
, e AS (SELECT * FROM events WHERE item_id IS NOT NULL),
c AS (SELECT item_id, date, category_id, row_number() OVER (PARTITION BY item_id, date ORDER BY count(*) DESC, category_id) AS place
      FROM e WHERE category_id IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT *, lag(category_id) OVER (PARTITION BY item_id ORDER BY date) AS old FROM c WHERE place = 1),
p AS (SELECT item_id, category_id, date AS valid_from,
             CAST(lead(date) OVER (PARTITION BY item_id ORDER BY date) - INTERVAL 1 DAY AS DATE) AS valid_to
      FROM m WHERE old IS DISTINCT FROM category_id)
SELECT p.item_id, p.category_id, valid_from, valid_to, count(*) AS events,
       count(*) FILTER (WHERE e.category_id IS DISTINCT FROM p.category_id) AS mismatches
FROM p JOIN e ON e.item_id = p.item_id AND e.date >= valid_from AND (valid_to IS NULL OR e.date <= valid_to) GROUP BY 1, 2, 3, 4
"""

REPURCHASE_SURVIVAL_SQL = CLEAN_EVENTS_CTE + """
, l AS (SELECT max(date) AS last_date FROM events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(date) AS first FROM buys WHERE user_id IS NOT NULL GROUP BY 1),
w AS (SELECT f.user_id, min(date) AS again, coalesce(min(date), any_value(last_date)) - any_value(first) AS wait
      FROM f CROSS JOIN l LEFT JOIN buys b ON b.user_id = f.user_id AND b.date > first GROUP BY 1),
d AS (SELECT CAST(unnest(range(1, max(wait) + 1)) AS INTEGER) AS day_n FROM w),
r AS (SELECT day_n, count(*) FILTER (WHERE wait >= day_n) AS at_risk, count(*) FILTER (WHERE wait = day_n AND again IS NOT NULL) AS returned
      FROM d CROSS JOIN w GROUP BY 1)
SELECT day_n, at_risk, returned, 100 * product(1 - returned / at_risk) OVER (ORDER BY day_n) AS share_waiting FROM r
"""

BUYER_VALUE_SCORES_SQL = CLEAN_EVENTS_CTE + """
, l AS (SELECT max(date) AS last_date FROM events WHERE user_id IS NOT NULL),
b AS (SELECT user_id, CAST(any_value(last_date) - max(date) AS INTEGER) AS recency_days, count(*) AS purchases
      FROM buys CROSS JOIN l WHERE user_id IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score FROM b
"""

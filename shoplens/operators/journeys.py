"""What led to each purchase, how many shoppers are on the site at once, and which way visits take.

Crawlers and other heavy users act on every day of the log, so their events are first split by time
and only small summaries of each part are put in order over the whole log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.constants import BUY, CART, FAV, LOCAL_TZ, LOG_END, LOG_START, PV
from shoplens.functions.time import epoch_to_local
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE
from shoplens.operators.sequences import session_slots

#: Of touches in the same second, the one with the highest weight counts.
TOUCH_WEIGHTS = {PV: 0, FAV: 1, CART: 2}


def purchase_attribution(events: DataFrame, part_seconds: int = 86400) -> DataFrame:
    """Each purchase with the user's last view, cart or favourite in the same category up to then.

    ``(user_id, item_id, category_id, buy_ts, touch_type, touch_item_id, touch_ts)``; the touch is NULL if
    there is none, as for purchases of unknown users or categories. In one second a cart goes before
    a favourite and that before a view, then the smallest item id.

    Events of a user and category are searched in parts of ``part_seconds``, each of which also knows the last
    touch of the parts before it. So no task sorts more of a user's events than fall into one part.
    """
    known = F.col("user_id").isNotNull() & F.col("category_id").isNotNull()
    weight = F.create_map(*(F.lit(x) for pair in TOUCH_WEIGHTS.items() for x in pair))[F.col("behavior_type")]
    # Ordered so that the greatest struct is the latest touch and, in one second, the one that counts.
    touch = F.struct("timestamp", weight.alias("weight"), (-F.col("item_id")).alias("item"), "behavior_type")
    key, part = ["user_id", "category_id"], F.floor(F.col("timestamp") / part_seconds).alias("part")
    is_buy = F.col("behavior_type") == BUY
    columns = ["user_id", "item_id", "category_id", "timestamp"]
    both = events.where(known).select(*columns, part, is_buy.alias("is_buy"), F.when(~is_buy, touch).alias("touch"))

    so_far = Window.partitionBy(*key, "part").orderBy("timestamp", "is_buy", "touch").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("touch", F.last("touch", ignorenulls=True).over(so_far)).where("is_buy")
    earlier = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = both.groupBy(*key, "part").agg(F.max("touch").alias("latest"))
    parts = parts.withColumn("before", F.last("latest", ignorenulls=True).over(earlier)).where("before is not null")
    found = placed.join(parts.drop("latest"), [*key, "part"], "left").select(*columns, F.coalesce("touch", "before").alias("touch"))
    found = found.unionByName(events.where(is_buy & ~known).select(*columns), allowMissingColumns=True)
    return found.select("user_id", "item_id", "category_id", F.col("timestamp").alias("buy_ts"),
                        F.col("touch.behavior_type").alias("touch_type"), (-F.col("touch.item")).alias("touch_item_id"),
                        F.col("touch.timestamp").alias("touch_ts"))


def concurrent_visitors(events: DataFrame, gap: int = 1800) -> DataFrame:
    """``(hour_start, peak_visits, peak_ts)``: the most visits under way in one second of each local hour.

    Visits are the sessions of :func:`~shoplens.operators.sequences.user_sessions`, from their first to their last
    second. ``peak_ts`` is the earliest second with that many. Hours without visits are left out.

    Starts and ends are added up per second, then running totals are taken within each hour; only the sums of whole
    hours are put in order in one task.
    """
    visits = session_slots(events, gap).groupBy("user_id", "session_start").agg(F.max("last_ts").alias("session_end"))
    first_hour, last_hour = (F.floor(F.col(c) / 3600) for c in ("session_start", "session_end"))
    # A row without change at the start of every hour that a visit touches, as the peak may be carried over.
    changes = F.concat(
        F.array(F.struct(F.col("session_start").alias("second"), F.lit(1).alias("change")),
                F.struct((F.col("session_end") + 1).alias("second"), F.lit(-1).alias("change"))),
        F.transform(F.sequence(first_hour, last_hour), lambda hour: F.struct((hour * 3600).alias("second"), F.lit(0).alias("change"))))
    seconds = visits.select(F.inline(changes)).groupBy("second").agg(F.sum("change").alias("change"))
    seconds = seconds.withColumn("hour", F.floor(F.col("second") / 3600))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    levels = seconds.withColumn("level", F.sum("change").over(so_far)).join(hours, "hour").withColumn(
        "level", F.col("level") + F.col("before"))
    peaks = levels.groupBy("hour").agg(F.max(F.struct("level", -F.col("second"))).alias("peak")).where("peak.level > 0")
    return peaks.select(epoch_to_local(F.col("hour") * 3600, LOCAL_TZ, (LOG_START - 3600, LOG_END + 3600)).alias("hour_start"),
                        F.col("peak.level").alias("peak_visits"), (-F.col("peak.col2")).alias("peak_ts"))


PURCHASE_ATTRIBUTION_SQL = CLEAN_EVENTS_CTE + """
, b AS (SELECT row_number() OVER () AS id, * FROM buys),
t AS (SELECT b.id, e.behavior_type, e.item_id, e."timestamp",
             row_number() OVER (PARTITION BY b.id ORDER BY e."timestamp" DESC,
               CASE e.behavior_type WHEN 'cart' THEN 1 WHEN 'fav' THEN 2 ELSE 3 END, e.item_id NULLS LAST) AS place
      FROM b JOIN events e ON e.user_id = b.user_id AND e.category_id = b.category_id AND e."timestamp" <= b."timestamp"
      WHERE e.behavior_type <> 'buy')
SELECT b.user_id, b.item_id, b.category_id, b."timestamp" AS buy_ts, t.behavior_type AS touch_type, t.item_id AS touch_item_id,
       t."timestamp" AS touch_ts
FROM b LEFT JOIN t ON t.id = b.id AND t.place = 1
"""

_VISITS_CTE = CLEAN_EVENTS_CTE + """
, k AS (SELECT DISTINCT user_id, "timestamp" AS ts FROM events WHERE user_id IS NOT NULL),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS brk FROM k),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM m),
v AS (SELECT user_id, visit, min(ts) AS a, max(ts) AS z FROM s GROUP BY 1, 2)
"""

CONCURRENT_VISITORS_SQL = _VISITS_CTE + """
, h AS (SELECT DISTINCT unnest(range(a // 3600, z // 3600 + 1)) AS hour FROM v),
c AS (SELECT a AS second FROM v UNION SELECT hour * 3600 FROM h),
n AS (SELECT second, count(*) AS visits FROM c JOIN v ON a <= second AND second <= z GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY second // 3600 ORDER BY visits DESC, second) AS place FROM n)
SELECT make_timestamp((second // 3600 * 3600 + 28800) * 1000000) AS hour_start, visits AS peak_visits, second AS peak_ts
FROM r WHERE place = 1
"""

"""Product analyses: best sellers, category penetration, repurchase, long tail and concentration.

"Sales" always means a count of purchase rows: the log has no price or quantity. Every
ranking has a total order (ties broken by id ascending, NULL last), so results do not depend
on partitioning.

Long-tail figures never sort the item table in one task. Per-item sales are folded into a
histogram ``(sales, items)``; with N purchases it has fewer than sqrt(2N) rows (distinct
positive sales values summing to at most N), about 2,000 rows at 2 million purchases. Head
sums, running shares and the Gini coefficient are exact sums over that histogram.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rates import distinct_with_null, pct
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE, purchases


def _ranked(df: DataFrame, metric: str, key: str):
    return df.orderBy(F.col(metric).desc(), F.col(key).asc_nulls_last())


def top_products(events: DataFrame, n: int = 20) -> DataFrame:
    """``(item_id, buy_count)``: the ``n`` items with most purchase rows; NULL item is one group."""
    sales = purchases(events).groupBy("item_id").agg(F.count(F.lit(1)).alias("buy_count"))
    return _ranked(sales, "buy_count", "item_id").limit(n)


def category_penetration(events: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` categories by distinct buyers, with purchases and share of all buyers.

    The denominator counts distinct buyers over all purchases (a NULL user counts once); it is
    a scalar subquery, so it stays in the plan and is computed once.
    """
    buys = purchases(events)
    total_buyers = buys.select(distinct_with_null(F.col("user_id"))).scalar()
    per_cat = buys.groupBy("category_id").agg(
        F.count_distinct("user_id").alias("buyer_count"),
        F.count(F.lit(1)).alias("buy_times"),
    )
    top = _ranked(per_cat, "buyer_count", "category_id").limit(n)
    return _ranked(top.withColumn("penetration", pct(F.col("buyer_count"), total_buyers)),
                   "buyer_count", "category_id")


def repurchase_rate(events: DataFrame, n: int = 20, min_buyers: int = 10,
                    min_purchases: int = 2) -> DataFrame:
    """Top ``n`` items by share of buyers who bought them ``min_purchases`` times or more.

    Purchases are first counted per (item, user). ``total_buyers`` counts non-NULL users and
    items below ``min_buyers`` are dropped; the NULL user's group can still count as a repeat
    buyer, as in the report.
    """
    per_user = purchases(events).groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_item = per_user.groupBy("item_id").agg(
        F.count("user_id").alias("total_buyers"),
        F.count_if(F.col("n") >= F.lit(min_purchases)).alias("repeat_buyers"),
        F.sum("n").alias("total_sales"),
    ).where(F.col("total_buyers") >= F.lit(min_buyers))
    rated = per_item.withColumn("repurchase_rate", pct(F.col("repeat_buyers"), F.col("total_buyers")))
    return _ranked(rated, "repurchase_rate", "item_id").limit(n)


def item_sales(events: DataFrame, keys=("item_id",), include_null_items: bool = True) -> DataFrame:
    """Purchases per item (and optional extra keys): ``(*keys, sales)``."""
    buys = purchases(events)
    if not include_null_items:
        buys = buys.where(F.col("item_id").isNotNull())
    return buys.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"))


def sales_histogram(sales: DataFrame, keys=()) -> DataFrame:
    """``(*keys, sales, items)``: how many items sold exactly ``sales`` times."""
    return sales.groupBy(*keys, "sales").agg(F.count(F.lit(1)).alias("items"))


def _head_summary(hist: DataFrame, head_fraction: float, keys=()) -> DataFrame:
    """Head-of-catalogue figures from a sales histogram, per group of ``keys``.

    Rows are ordered by sales descending; ``before`` is the number of items in earlier rows.
    The head takes ``floor(total_items * head_fraction)`` best sellers, i.e.
    ``greatest(0, least(items, head_items - before))`` items of each row. Ties at the cut have
    equal sales, so the sum does not depend on which tied items are taken.
    """
    keys = list(keys)
    by_key = Window.partitionBy(*keys)
    desc = by_key.orderBy(F.col("sales").desc()).rowsBetween(Window.unboundedPreceding, -1)
    fraction = F.lit(Decimal(repr(float(head_fraction))))
    staged = hist.select(
        *keys, "sales", "items",
        F.sum("items").over(by_key).alias("total_items"),
        F.coalesce(F.sum("items").over(desc), F.lit(0)).alias("before"),
    ).withColumn("head_items", F.floor(F.col("total_items") * fraction).cast("long"))
    taken = F.greatest(F.lit(0), F.least(F.col("items"), F.col("head_items") - F.col("before")))
    summary = staged.groupBy(*keys).agg(
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("total_items"),
        F.coalesce(F.max("head_items"), F.lit(0)).cast("long").alias("head_items"),
        F.coalesce(F.sum(F.col("sales") * taken), F.lit(0)).cast("long").alias("head_sales"),
        F.coalesce(F.sum(F.col("sales") * F.col("items")), F.lit(0)).cast("long").alias("total_sales"),
    )
    return summary.withColumn("head_share", pct(F.col("head_sales"), F.col("total_sales")))


def long_tail_share(events: DataFrame, head_fraction: float = 0.2) -> DataFrame:
    """One row: purchased items, head size, head sales, all sales and head share of sales."""
    return _head_summary(sales_histogram(item_sales(events)), head_fraction)


def long_tail_by_category(events: DataFrame, head_fraction: float = 0.2) -> DataFrame:
    """The long-tail share within every category (rows with NULL category or item are left out).

    The per-category histograms are bounded like the global one; the window runs per
    category, so no task holds more than one category's histogram.
    """
    buys = purchases(events).where(F.col("category_id").isNotNull() & F.col("item_id").isNotNull())
    sales = buys.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("sales"))
    return (_head_summary(sales_histogram(sales, ["category_id"]), head_fraction, ["category_id"])
            .orderBy("category_id"))


def cumulative_sales_curve(events: DataFrame) -> DataFrame:
    """``(item_id, sales, cum_pct)``: share of all sales made by items selling at least as much.

    The running sum is taken over the histogram with a RANGE frame, so tied items share one
    value, then joined back to items on ``sales``. The histogram is broadcast; its size is
    bounded by sqrt(2N) rows as explained in the module docstring.
    """
    sales = item_sales(events)
    hist = sales_histogram(sales)
    desc = Window.orderBy(F.col("sales").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    curve = hist.select(
        "sales",
        pct(F.sum(F.col("sales") * F.col("items")).over(desc),
            F.sum(F.col("sales") * F.col("items")).over(Window.partitionBy())).alias("cum_pct"),
    )
    return sales.join(F.broadcast(curve), "sales").select("item_id", "sales", "cum_pct")


def item_sales_gini(events: DataFrame) -> DataFrame:
    """One row: purchased items n, total sales and the Gini coefficient of per-item sales.

    With sales sorted ascending, ``gini = sum((2i - n - 1) * x_i) / (n * total)``. A histogram
    row of value x holding c items at positions b+1..b+c contributes ``x * c * (2b + c - n)``,
    so the sum needs no per-item sort. 0 for one item, NULL for none.
    """
    hist = sales_histogram(item_sales(events, include_null_items=False))
    asc = Window.orderBy("sales").rowsBetween(Window.unboundedPreceding, -1)
    staged = hist.select(
        "sales", "items",
        F.coalesce(F.sum("items").over(asc), F.lit(0)).alias("before"),
        F.sum("items").over(Window.partitionBy()).alias("n"),
    )
    term = (F.col("sales").cast("double") * F.col("items")
            * (F.lit(2) * F.col("before") + F.col("items") - F.col("n")))
    agg = staged.agg(
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum(F.col("sales") * F.col("items")), F.lit(0)).cast("long").alias("total_sales"),
        F.sum(term).alias("_num"),
    )
    gini = F.try_divide(F.col("_num"), F.col("items").cast("double") * F.col("total_sales"))
    return agg.select("items", "total_sales", gini.alias("gini"))


def top_items_per_category(events: DataFrame, n: int = 5) -> DataFrame:
    """Within each category, its ``n`` best-selling items, numbered 1..n (ties by item id).

    ``row_number() <= n`` lets Spark trim each category to ``n`` rows before the window's
    shuffle, so a hot category never moves more than ``n`` rows per partition.
    """
    buys = purchases(events).where(F.col("category_id").isNotNull() & F.col("item_id").isNotNull())
    per = buys.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("buys"))
    w = Window.partitionBy("category_id").orderBy(F.col("buys").desc(), F.col("item_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
            .select("category_id", "rank", "item_id", "buys").orderBy("category_id", "rank"))


def item_category_conflicts(events: DataFrame) -> DataFrame:
    """Items logged under two or more categories, with their most frequent category."""
    per = (events.where(F.col("item_id").isNotNull() & F.col("category_id").isNotNull())
           .groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("n")))
    top = F.min_by(F.col("category_id"), F.struct((-F.col("n")).alias("neg_n"), F.col("category_id")))
    return (per.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("categories"),
        F.sum("n").alias("events"),
        top.alias("main_category"),
        F.max("n").alias("main_events"),
    ).where(F.col("categories") >= 2))


def item_conversion(events: DataFrame) -> DataFrame:
    """Per item: distinct viewers and buyers, buyers per hundred viewers, views and purchases."""
    df = events.where(F.col("item_id").isNotNull())
    bt = F.col("behavior_type")
    return (df.groupBy("item_id").agg(
        F.count_distinct(F.when(bt == "pv", F.col("user_id"))).alias("viewers"),
        F.count_distinct(F.when(bt == "buy", F.col("user_id"))).alias("buyers"),
        F.count_if(bt == "pv").alias("pv"),
        F.count_if(bt == "buy").alias("buy"),
    ).select("item_id", "viewers", "buyers", pct(F.col("buyers"), F.col("viewers")).alias("buyer_rate"),
             "pv", "buy"))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per carted item: users who carted it, those of them who never bought it, and their share.

    One aggregate over distinct (item, user) pairs flags carting and buying, so no join is
    needed between carts and purchases.
    """
    df = events.where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull()
                      & F.col("behavior_type").isin("cart", "buy"))
    per_pair = df.groupBy("item_id", "user_id").agg(
        F.max(F.col("behavior_type") == "cart").alias("carted"),
        F.max(F.col("behavior_type") == "buy").alias("bought"),
    ).where(F.col("carted"))
    return (per_pair.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("cart_users"),
        F.count_if(~F.col("bought")).alias("abandoned_users"),
    ).withColumn("abandonment_rate", pct(F.col("abandoned_users"), F.col("cart_users"))))


def category_behavior_summary(events: DataFrame) -> DataFrame:
    """Per category (NULL is one): events of each behaviour, distinct users, buys per 100 views."""
    bt = F.col("behavior_type")
    return (events.groupBy("category_id").agg(
        *[F.count_if(bt == b).alias(b) for b in ("pv", "cart", "fav", "buy")],
        F.count_distinct("user_id").alias("users"),
    ).withColumn("buy_per_pv", pct(F.col("buy"), F.col("pv"))).orderBy(F.col("category_id").asc_nulls_last()))


TOP_PRODUCTS_SQL = CLEAN_EVENTS_CTE + """
SELECT item_id, count(*) AS buy_count FROM buys GROUP BY item_id
ORDER BY buy_count DESC, item_id NULLS LAST LIMIT 20
"""

CATEGORY_PENETRATION_SQL = CLEAN_EVENTS_CTE + """
SELECT category_id, count(DISTINCT user_id) AS buyer_count, count(*) AS buy_times,
       count(DISTINCT user_id)::DOUBLE / nullif((SELECT count(DISTINCT [user_id]) FROM buys), 0) * 100 AS penetration
FROM buys GROUP BY category_id
ORDER BY buyer_count DESC, category_id NULLS LAST LIMIT 20
"""

REPURCHASE_RATE_SQL = CLEAN_EVENTS_CTE + """
, per_user AS (SELECT item_id, user_id, count(*) AS n FROM buys GROUP BY item_id, user_id)
SELECT item_id, count(user_id) AS total_buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       sum(n)::BIGINT AS total_sales,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(user_id) * 100 AS repurchase_rate
FROM per_user GROUP BY item_id HAVING count(user_id) >= 10
ORDER BY repurchase_rate DESC, item_id NULLS LAST LIMIT 20
"""

LONG_TAIL_SHARE_SQL = CLEAN_EVENTS_CTE + """
, sales AS (SELECT item_id, count(*) AS s FROM buys GROUP BY item_id),
ranked AS (SELECT s, row_number() OVER (ORDER BY s DESC, item_id) AS r FROM sales),
tot AS (SELECT count(*) AS total_items, coalesce(sum(s), 0)::BIGINT AS total_sales FROM sales)
SELECT total_items, floor(total_items * 0.2)::BIGINT AS head_items,
       coalesce((SELECT sum(s) FROM ranked WHERE r <= floor(total_items * 0.2)), 0)::BIGINT AS head_sales,
       total_sales,
       coalesce((SELECT sum(s) FROM ranked WHERE r <= floor(total_items * 0.2)), 0)::DOUBLE
         / nullif(total_sales, 0) * 100 AS head_share
FROM tot
"""

CUMULATIVE_SALES_CURVE_SQL = CLEAN_EVENTS_CTE + """
, sales AS (SELECT item_id, count(*) AS sales FROM buys GROUP BY item_id)
SELECT item_id, sales,
       (sum(sales) OVER (ORDER BY sales DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
         / sum(sales) OVER () * 100 AS cum_pct
FROM sales ORDER BY sales DESC, item_id NULLS LAST
"""

ITEM_SALES_GINI_SQL = CLEAN_EVENTS_CTE + """
, x AS (SELECT count(*) AS x FROM buys WHERE item_id IS NOT NULL GROUP BY item_id),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS i, count(*) OVER () AS n, sum(x) OVER () AS t FROM x)
SELECT (SELECT count(*) FROM x) AS items, (SELECT coalesce(sum(x), 0) FROM x)::BIGINT AS total_sales,
       (SELECT sum((2 * i - n - 1) * x)::DOUBLE / (max(n) * max(t)) FROM r) AS gini
"""

TOP_ITEMS_PER_CATEGORY_SQL = CLEAN_EVENTS_CTE + """
SELECT category_id, rank, item_id, buys FROM (
  SELECT category_id, item_id, count(*) AS buys,
         row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, item_id)::INTEGER AS rank
  FROM buys WHERE category_id IS NOT NULL AND item_id IS NOT NULL GROUP BY category_id, item_id
) WHERE rank <= 5 ORDER BY category_id, rank
"""

LONG_TAIL_BY_CATEGORY_SQL = CLEAN_EVENTS_CTE + """
, sales AS (SELECT category_id, item_id, count(*) AS s FROM buys
            WHERE category_id IS NOT NULL AND item_id IS NOT NULL GROUP BY category_id, item_id),
ranked AS (SELECT category_id, s, row_number() OVER (PARTITION BY category_id ORDER BY s DESC, item_id) AS r,
                  count(*) OVER (PARTITION BY category_id) AS total_items FROM sales)
SELECT category_id, max(total_items) AS total_items, floor(max(total_items) * 0.2)::BIGINT AS head_items,
       coalesce(sum(s) FILTER (WHERE r <= floor(total_items * 0.2)), 0)::BIGINT AS head_sales,
       sum(s)::BIGINT AS total_sales,
       coalesce(sum(s) FILTER (WHERE r <= floor(total_items * 0.2)), 0)::DOUBLE / sum(s) * 100 AS head_share
FROM ranked GROUP BY category_id ORDER BY category_id
"""

ITEM_CATEGORY_CONFLICTS_SQL = CLEAN_EVENTS_CTE + """
, per AS (SELECT item_id, category_id, count(*) AS n FROM events
          WHERE item_id IS NOT NULL AND category_id IS NOT NULL GROUP BY item_id, category_id)
SELECT item_id, count(*) AS categories, sum(n)::BIGINT AS events,
       arg_min(category_id, (-n, category_id)) AS main_category, max(n) AS main_events
FROM per GROUP BY item_id HAVING count(*) >= 2 ORDER BY item_id
"""

ITEM_CONVERSION_SQL = CLEAN_EVENTS_CTE + """
SELECT item_id,
       count(DISTINCT user_id) FILTER (WHERE behavior_type = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior_type = 'buy') AS buyers,
       (count(DISTINCT user_id) FILTER (WHERE behavior_type = 'buy'))::DOUBLE
         / nullif(count(DISTINCT user_id) FILTER (WHERE behavior_type = 'pv'), 0) * 100 AS buyer_rate,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy
FROM events WHERE item_id IS NOT NULL GROUP BY item_id
"""

CART_ABANDONMENT_SQL = CLEAN_EVENTS_CTE + """
, pairs AS (SELECT item_id, user_id, bool_or(behavior_type = 'cart') AS carted,
                   bool_or(behavior_type = 'buy') AS bought
            FROM events WHERE item_id IS NOT NULL AND user_id IS NOT NULL GROUP BY item_id, user_id)
SELECT item_id, count(*) AS cart_users, count(*) FILTER (WHERE NOT bought) AS abandoned_users,
       (count(*) FILTER (WHERE NOT bought))::DOUBLE / count(*) * 100 AS abandonment_rate
FROM pairs WHERE carted GROUP BY item_id ORDER BY item_id
"""

CATEGORY_BEHAVIOR_SUMMARY_SQL = CLEAN_EVENTS_CTE + """
SELECT category_id,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
       count(*) FILTER (WHERE behavior_type = 'cart') AS cart,
       count(*) FILTER (WHERE behavior_type = 'fav') AS fav,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy,
       count(DISTINCT user_id) AS users,
       (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE
         / nullif(count(*) FILTER (WHERE behavior_type = 'pv'), 0) * 100 AS buy_per_pv
FROM events GROUP BY category_id ORDER BY category_id NULLS LAST
"""

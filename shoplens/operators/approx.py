"""Approximate and sampled analyses for dashboards where exact distinct counts cost too much.

Distinct counts use HyperLogLog sketches of bounded size that are merged map-side, so no distinct
values are shuffled; small groups are counted exactly. Quantiles use
``percentile_approx``, a mergeable Greenwald-Khanna summary of bounded size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.constants import BUY
from shoplens.functions.rates import pct

# Binary logarithm of the sketches' size: a relative standard deviation of 0.7%.
SKETCH_BITS = 14

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _distinct(column: str, bits: int) -> Column:
    """Estimated number of distinct values other than NULL."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, bits))


def approx_daily_active_users(events: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``(date, approx_dau, total_actions)``: estimated distinct users and exact events per day."""
    return (events.groupBy("date").agg(
        _distinct("user_id", bits).alias("approx_dau"),
        F.count(F.lit(1)).alias("total_actions"),
    ).orderBy("date"))


def approx_dataset_profile(events: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """One row: exact records and date range, estimated distinct non-NULL users, items, categories."""
    return events.agg(
        F.count(F.lit(1)).alias("total_records"),
        _distinct("user_id", bits).alias("users"),
        _distinct("item_id", bits).alias("items"),
        _distinct("category_id", bits).alias("categories"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def approx_item_sales_quantiles(events: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """``(quantile, sales)``: approximate quantiles of purchases per item (NULL sales with no buys).

    The rank error of ``percentile_approx`` is at most N / ``accuracy`` items.
    """
    sales = (events.where((F.col("behavior_type") == F.lit(BUY)) & F.col("item_id").isNotNull())
             .groupBy("item_id").agg(F.count(F.lit(1)).alias("sales")))
    qs = sales.agg(F.percentile_approx("sales", list(quantiles), accuracy).alias("q"))
    rows = [F.struct(F.lit(float(q)).alias("quantile"), F.element_at("q", i + 1).cast("long").alias("sales"))
            for i, q in enumerate(quantiles)]
    return qs.select(F.inline(F.array(*rows)))


def approx_category_penetration(events: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per category: estimated distinct buyers, exact purchases, and estimated share of all buyers."""
    buys = events.where(F.col("behavior_type") == F.lit(BUY))
    all_buyers = buys.select(_distinct("user_id", bits)).scalar()
    per = buys.groupBy("category_id").agg(
        _distinct("user_id", bits).alias("approx_buyers"),
        F.count(F.lit(1)).alias("buy_times"),
    )
    return (per.withColumn("penetration", pct(F.col("approx_buyers"), all_buyers))
            .orderBy(F.col("approx_buyers").desc(), F.col("category_id").asc_nulls_last()))


def sampled_behavior_share(events: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Behaviour shares estimated from a Bernoulli sample keeping each event with ``fraction``.

    Sampling happens per partition inside the scan's pipeline, before any shuffle.
    """
    sample = events.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("sampled"))
    total = F.sum("sampled").over(Window.partitionBy())
    return (counts.select("behavior_type", "sampled", pct(F.col("sampled"), total).alias("est_pct"))
            .orderBy(F.col("sampled").desc(), "behavior_type"))


def heavy_hitter_items(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of all events of known items, with their event counts.

    Counts are exact: the per-item aggregate is combined map-side and spills to disk, so its
    memory per task is bounded, and the total is a scalar subquery. Exact counts meet any
    error bound an approximate method would promise.
    """
    known = events.where(F.col("item_id").isNotNull())
    total = known.select(F.count(F.lit(1))).scalar()
    counts = known.groupBy("item_id").agg(F.count(F.lit(1)).alias("approx_events"))
    return (counts.where(F.col("approx_events").cast("double") >= F.lit(share) * total)
            .orderBy(F.col("approx_events").desc(), "item_id"))

"""Analysis jobs over a data folder: each reads the shop's tables and returns a lazy result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``; it reads the raw log, cleans it and applies one operator. Nothing runs
until the caller acts on the returned DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (approx, audience, baskets, charts, cleaning, history, journeys, models, paths, products,
                                purchases, quality, retention, sequences)
from shoplens.functions.time import iso_weekday
from shoplens.sources.tables import read_table, table_bytes


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events of ``behavior_log`` with local calendar columns (no weekday label)."""
    return cleaning.clean_events(read_table(spark, data_dir, "behavior_log"))


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def log_tasks(spark: SparkSession, data_dir: str) -> int:
    return quality.event_tasks(spark, table_bytes(spark, data_dir, "behavior_log"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekday_labels")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, labelled event table, also exposed to SQL as view ``user_behavior``."""
    events = cleaning.clean_labelled_events(read_table(spark, data_dir, "behavior_log"), labels(spark, data_dir))
    return cleaning.register_view(events)


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_events(read_table(spark, data_dir, "behavior_log"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.dataset_profile(cleaned(spark, data_dir))


def traffic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.traffic_overview(cleaned(spark, data_dir))


def behavior_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.behavior_distribution(cleaned(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.conversion_funnel(cleaned(spark, data_dir))


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.funnel_by_category(cleaned(spark, data_dir))


def funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.funnel_by_day(cleaned(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.daily_active_users(cleaned(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products(cleaned(spark, data_dir))


def category_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_penetration(cleaned(spark, data_dir))


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.repurchase_rate(cleaned(spark, data_dir))


def long_tail_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.long_tail_share(cleaned(spark, data_dir))


def long_tail_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.long_tail_by_category(cleaned(spark, data_dir))


def cumulative_sales_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.cumulative_sales_curve(cleaned(spark, data_dir))


def item_sales_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.item_sales_gini(cleaned(spark, data_dir))


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_items_per_category(cleaned(spark, data_dir))


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.item_category_conflicts(cleaned(spark, data_dir))


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.item_conversion(cleaned(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.cart_abandonment(cleaned(spark, data_dir))


def category_behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_behavior_summary(cleaned(spark, data_dir))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.hourly_pattern(cleaned(spark, data_dir))


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.daily_conversion(cleaned(spark, data_dir))


def weekday_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.weekday_purchases(cleaned(spark, data_dir), labels(spark, data_dir))


def weekday_purchases_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.weekday_purchases_per_day(cleaned(spark, data_dir), labels(spark, data_dir))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.purchase_frequency(cleaned(spark, data_dir))


def repeat_buyer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.repeat_buyer_split(cleaned(spark, data_dir))


def top_categories_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.top_categories_by_hour(cleaned(spark, data_dir))


def daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.daily_top_items(cleaned(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.weekday_hour_heatmap(cleaned(spark, data_dir))


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.category_daily_trend(cleaned(spark, data_dir))


def behavior_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.behavior_rollup(cleaned(spark, data_dir))


def daypart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.daypart_conversion(cleaned(spark, data_dir))


def chart_behavior_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_behavior_share(cleaned(spark, data_dir))


def chart_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_daily_active(cleaned(spark, data_dir))


def chart_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_hourly_activity(cleaned(spark, data_dir))


def chart_weekday_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_weekday_purchases(cleaned(spark, data_dir), labels(spark, data_dir))


def chart_conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_conversion_trend(cleaned(spark, data_dir))


def event_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_quality_summary(raw_log(spark, data_dir), tasks=log_tasks(spark, data_dir))


def invalid_behavior_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_behavior_values(raw_log(spark, data_dir))


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_event_rows(raw_log(spark, data_dir), log_tasks(spark, data_dir))


def bot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bot_users(cleaned(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.user_activity_profile(cleaned(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_retention(cleaned(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.new_vs_returning_daily(cleaned(spark, data_dir))


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.rolling_7day_active_users(cleaned(spark, data_dir))


def dau_mau_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.dau_mau_ratio(cleaned(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.purchase_intervals(cleaned(spark, data_dir))


def one_time_buyer_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.one_time_buyer_recall(cleaned(spark, data_dir))


def churned_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.churned_buyers(cleaned(spark, data_dir))


def user_category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.user_category_diversity(cleaned(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.time_to_first_purchase(cleaned(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.user_sessions(cleaned(spark, data_dir))


def ordered_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.ordered_item_funnel(cleaned(spark, data_dir))


def view_to_purchase_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.view_to_purchase_latency(cleaned(spark, data_dir))


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.co_purchase_pairs(cleaned(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.category_affinity(cleaned(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.item_similarity(cleaned(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(cleaned(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(cleaned(spark, data_dir))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_dataset_profile(cleaned(spark, data_dir))


def approx_item_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_item_sales_quantiles(cleaned(spark, data_dir))


def approx_category_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_category_penetration(cleaned(spark, data_dir))


def sampled_behavior_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_behavior_share(cleaned(spark, data_dir))


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_items(cleaned(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.user_segments(cleaned(spark, data_dir))


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.repurchase_propensity(cleaned(spark, data_dir))


def implicit_item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.implicit_item_recommendations(cleaned(spark, data_dir))


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.time_range_filter(raw_log(spark, data_dir))


def behavior_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.behavior_filter(raw_log(spark, data_dir))


def local_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_local_calendar(raw_log(spark, data_dir), ("datetime",))


def date_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_local_calendar(raw_log(spark, data_dir), ("datetime", "date", "hour"))


def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-bounds raw rows with local date, ISO weekday and its label (lang 'zh')."""
    dated = cleaning.with_local_calendar(raw_log(spark, data_dir), ("date",))
    with_num = dated.withColumn("weekday_num", iso_weekday(dated["date"]))
    return cleaning.label_weekdays(with_num, labels(spark, data_dir)).select(
        "user_id", "item_id", "category_id", "behavior_type", "timestamp", "date", "weekday_num", "day_of_week")


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned events read back through SQL from the view ``user_behavior``."""
    clean_events(spark, data_dir)
    return spark.sql(f"SELECT * FROM {cleaning.VIEW_NAME}")


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.session_conversion(cleaned(spark, data_dir))


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.hourly_active_users(cleaned(spark, data_dir))


def view_to_cart_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.view_to_cart_latency(cleaned(spark, data_dir))


def funnel_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.funnel_by_hour(cleaned(spark, data_dir))


def basket_size_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_size_by_day(cleaned(spark, data_dir))


def cart_to_buy_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.cart_to_buy_latency(cleaned(spark, data_dir))


def category_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.category_switching(cleaned(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    events = cleaned(spark, data_dir)
    buyers = events.where("behavior_type = 'buy' and user_id is not null and item_id is not null")
    return baskets.association_rules(baskets.frequent_itemsets(events), buyers.select("user_id").distinct().count())


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.purchase_paths(cleaned(spark, data_dir))


def bought_after_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.bought_after_viewing(cleaned(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.category_demand_forecast(cleaned(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.purchase_attribution(cleaned(spark, data_dir))


def concurrent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.concurrent_visitors(cleaned(spark, data_dir))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.repurchase_survival(cleaned(spark, data_dir))


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.buyer_value_scores(cleaned(spark, data_dir))


def frequent_view_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.frequent_view_paths(cleaned(spark, data_dir))

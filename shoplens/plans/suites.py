"""Report suites: run groups of analyses over one cleaned event table and write each result.

A suite cleans its input once and keeps the slice it reads persisted (its columns only, and
only purchases when that is all it reads; memory, spilling to disk) while its analyses run,
so the raw input is scanned once rather than once per analysis; a lost executor's blocks are
recomputed from lineage. The whole report reads delivered CSV files,
whose parsing is costlier, so it writes the cleaned events once as a Parquet table under the
job folder and every analysis reads that table. Each result is written with overwrite, so a
rerun replaces all earlier output. Suites return ``(result, row_count)`` for the tables they
wrote, counted from the written tables.
"""

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import audience, charts, cleaning, intake, products, purchases
from shoplens.plans.storage import job_dir
from shoplens.sources.delivered import parse_event_lines, read_event_csv
from shoplens.sources.tables import read_table

Analysis = Callable[[DataFrame, DataFrame], DataFrame]

BEHAVIOR_SUITE: dict[str, Analysis] = {
    "traffic_overview": lambda e, _: audience.traffic_overview(e),
    "behavior_distribution": lambda e, _: audience.behavior_distribution(e),
    "conversion_funnel": lambda e, _: audience.conversion_funnel(e),
    "daily_active_users": lambda e, _: audience.daily_active_users(e),
}

PRODUCT_SUITE: dict[str, Analysis] = {
    "top_products": lambda e, _: products.top_products(e, 20),
    "category_penetration": lambda e, _: products.category_penetration(e, 20),
    "repurchase_rate": lambda e, _: products.repurchase_rate(e, 20, min_buyers=10),
    "long_tail_share": lambda e, _: products.long_tail_share(e, 0.2),
}

PURCHASE_SUITE: dict[str, Analysis] = {
    "hourly_pattern": lambda e, _: purchases.hourly_pattern(e),
    "daily_conversion": lambda e, _: purchases.daily_conversion(e),
    "weekday_purchases": lambda e, labels: purchases.weekday_purchases(e, labels),
    "purchase_frequency": lambda e, _: purchases.purchase_frequency(e),
    "repeat_buyer_split": lambda e, _: purchases.repeat_buyer_split(e),
    "top_categories_by_hour": lambda e, _: purchases.top_categories_by_hour(e, 10),
}

CHARTS: dict[str, Analysis] = {
    "chart_behavior_share": lambda e, _: charts.chart_behavior_share(e),
    "chart_daily_active": lambda e, _: charts.chart_daily_active(e),
    "chart_hourly_activity": lambda e, _: charts.chart_hourly_activity(e),
    "chart_weekday_purchases": lambda e, labels: charts.chart_weekday_purchases(e, labels),
    "chart_conversion_trend": lambda e, _: charts.chart_conversion_trend(e),
}

REPORT: dict[str, Analysis] = {
    "dataset_profile": lambda e, _: audience.dataset_profile(e),
    **BEHAVIOR_SUITE,
    **PRODUCT_SUITE,
    "cumulative_sales_curve": lambda e, _: products.cumulative_sales_curve(e),
    **PURCHASE_SUITE,
    **CHARTS,
}


def write_results(spark: SparkSession, events: DataFrame, labels: DataFrame,
                  analyses: dict[str, Analysis], out_dir: str) -> DataFrame:
    """Write every analysis of ``events`` as a Parquet table ``<out_dir>/<name>``.

    Returns ``(result, row_count)`` counted from the written tables, in the given order.
    """
    for name, analysis in analyses.items():
        analysis(events, labels).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    counts = [spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("result"), "row_count", F.lit(i).alias("_i")) for i, name in enumerate(analyses)]
    stacked = counts[0]
    for c in counts[1:]:
        stacked = stacked.unionByName(c)
    return stacked.orderBy("_i").select("result", "row_count")


# Columns each suite reads, and whether it reads purchases only: a suite persists just that
# slice of the cleaned events (purchases are about 2% of all events).
SUITE_INPUTS = {
    "behavior_suite": (("user_id", "item_id", "behavior_type", "date"), False),
    "product_suite": (("user_id", "item_id", "category_id", "behavior_type"), True),
    "purchase_suite": (("user_id", "category_id", "behavior_type", "date", "hour", "weekday_num"), False),
}


def _run_suite(spark: SparkSession, data_dir: str, analyses: dict[str, Analysis], job: str,
               root: str | None) -> DataFrame:
    raw = read_table(spark, data_dir, "behavior_log")
    labels = read_table(spark, data_dir, "weekday_labels")
    columns, buys_only = SUITE_INPUTS[job]
    events = cleaning.clean_events(raw)
    if buys_only:
        events = cleaning.purchases(events)
    events = events.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_results(spark, events, labels, analyses, job_dir(spark, job, data_dir, root))
    finally:
        events.unpersist()


def behavior_suite(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Traffic overview, behaviour distribution, conversion funnel and daily activity as tables."""
    return _run_suite(spark, data_dir, BEHAVIOR_SUITE, "behavior_suite", root)


def product_suite(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Best sellers, category penetration, repurchase rate and long-tail share as tables."""
    return _run_suite(spark, data_dir, PRODUCT_SUITE, "product_suite", root)


def purchase_suite(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly, daily and weekday patterns, purchase frequency and hourly top categories as tables."""
    return _run_suite(spark, data_dir, PURCHASE_SUITE, "purchase_suite", root)


def clickstream_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole report from delivered CSV files: clean, profile, every analysis and chart dataset.

    The delivered lines are parsed and cleaned once, written as a Parquet table, exposed to
    SQL as ``user_behavior``, and every result is written as a table named after it.
    """
    base = job_dir(spark, "clickstream_report", data_dir, root)
    labels = read_table(spark, data_dir, "weekday_labels")
    return _report(spark, parse_event_lines(read_table(spark, data_dir, "behavior_csv")), labels, base)


def _report(spark: SparkSession, parsed: DataFrame, labels: DataFrame, base: str) -> DataFrame:
    cleaned_path = f"{base}/cleaned_events"
    cleaning.clean_labelled_events(parsed, labels).write.mode("overwrite").parquet(cleaned_path)
    events = cleaning.register_view(spark.read.parquet(cleaned_path))
    return write_results(spark, events, labels, REPORT, f"{base}/results")


#: Headline figures of the report: metric, result table, column, and the behaviour whose row holds it.
HEADLINES = [
    ("total_records", "dataset_profile", "total_records", None), ("users", "dataset_profile", "users", None),
    ("items", "dataset_profile", "items", None), ("categories", "dataset_profile", "categories", None),
    ("total_pv", "traffic_overview", "total_pv", None), ("avg_depth", "traffic_overview", "avg_depth", None),
    ("cart_rate", "conversion_funnel", "overall_rate", "cart"), ("fav_rate", "conversion_funnel", "overall_rate", "fav"),
    ("buy_rate", "conversion_funnel", "overall_rate", "buy"), ("head_share", "long_tail_share", "head_share", None),
    ("once_pct", "repeat_buyer_split", "once_pct", None), ("repeat_pct", "repeat_buyer_split", "repeat_pct", None),
]


def csv_folder_report(spark: SparkSession, csv_dir: str, labels: DataFrame, root: str | None = None) -> DataFrame:
    """The whole report on a folder of delivered CSV files; returns its headline figures.

    ``csv_dir`` is searched at any depth. The clean events become the SQL view ``user_behavior``
    and every result is written as a table, as in :func:`clickstream_report`. The twelve rows
    ``(metric, value)`` are read from the written tables.
    """
    base = job_dir(spark, "csv_folder_report", csv_dir, root)
    _report(spark, read_event_csv(spark, csv_dir), labels, base)
    figures = None
    for metric, table, column, behavior in HEADLINES:
        rows = spark.read.parquet(f"{base}/results/{table}")
        rows = rows.where(F.col("behavior_type") == behavior) if behavior else rows
        figure = rows.agg(F.first(column).cast("double").alias("value")).select(F.lit(metric).alias("metric"), "value")
        figures = figure if figures is None else figures.unionByName(figure)
    return figures


def write_result(result: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple = ()) -> None:
    """Write one result as a table at ``path``, replacing earlier output (CSV gets a header)."""
    writer = result.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def result_sink(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily activity written as a CSV table and a Parquet table; returns the Parquet table read back."""
    base = job_dir(spark, "result_sink", data_dir, root)
    result = audience.daily_active_users(cleaning.clean_events(read_table(spark, data_dir, "behavior_log")))
    write_result(result, f"{base}/daily_active_users_csv", "csv")
    write_result(result, f"{base}/daily_active_users")
    return spark.read.parquet(f"{base}/daily_active_users").orderBy("date")


# DuckDB statements of the suites' (result, row_count) rows, for tests: the number of rows
# each written analysis has under its own definition.
_ROW_COUNTS = {
    "dataset_profile": "SELECT 1",
    "traffic_overview": "SELECT 1",
    "behavior_distribution": "SELECT count(DISTINCT behavior_type) FROM events",
    "conversion_funnel": "SELECT 4",
    "daily_active_users": "SELECT count(DISTINCT date) FROM events",
    "top_products": "SELECT least(20, count(DISTINCT [item_id])) FROM buys",
    "category_penetration": "SELECT least(20, count(DISTINCT [category_id])) FROM buys",
    "repurchase_rate": """SELECT least(20, count(*)) FROM (SELECT item_id FROM buys GROUP BY item_id
                          HAVING count(DISTINCT user_id) >= 10)""",
    "long_tail_share": "SELECT 1",
    "cumulative_sales_curve": "SELECT count(DISTINCT [item_id]) FROM buys",
    "hourly_pattern": "SELECT count(DISTINCT hour) FROM events",
    "daily_conversion": "SELECT count(DISTINCT date) FROM events",
    "weekday_purchases": "SELECT count(DISTINCT weekday_num) FROM buys",
    "purchase_frequency": "SELECT count(DISTINCT n) FROM (SELECT count(*) AS n FROM buys GROUP BY user_id)",
    "repeat_buyer_split": "SELECT 1",
    "top_categories_by_hour": """SELECT coalesce(sum(least(10, c)), 0) FROM (
                                   SELECT hour, count(DISTINCT [category_id]) AS c FROM buys GROUP BY hour)""",
    "chart_behavior_share": "SELECT count(DISTINCT behavior_type) FROM events",
    "chart_daily_active": "SELECT count(DISTINCT date) FROM events",
    "chart_hourly_activity": "SELECT count(DISTINCT hour) FROM events",
    "chart_weekday_purchases": "SELECT count(DISTINCT weekday_num) FROM buys",
    "chart_conversion_trend": "SELECT count(DISTINCT date) FROM events",
}


def _row_count_sql(names) -> str:
    parts = [f"SELECT '{n}' AS result, ({_ROW_COUNTS[n]})::BIGINT AS row_count" for n in names]
    return cleaning.CLEAN_EVENTS_CTE + "\nUNION ALL\n".join(parts)


BEHAVIOR_SUITE_SQL = _row_count_sql(BEHAVIOR_SUITE)
PRODUCT_SUITE_SQL = _row_count_sql(PRODUCT_SUITE)
PURCHASE_SUITE_SQL = _row_count_sql(PURCHASE_SUITE)
CLICKSTREAM_REPORT_SQL = _row_count_sql(REPORT).replace(
    "FROM behavior_log", "FROM (" + intake.CSV_EVENT_SCAN_SQL + ") AS scanned", 1)

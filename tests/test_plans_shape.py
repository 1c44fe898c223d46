"""Plan properties: building an analysis starts no job, and no plan evaluates Python per row."""

import io
from contextlib import redirect_stdout

import pytest

from conftest import data_dir
from shoplens.plans import analyses

# Jobs that only build a plan. Pair mining, itemsets and models materialise intermediate
# tables on purpose and are not listed.
LAZY = ["clean_events", "distinct_events", "dataset_profile", "traffic_overview", "behavior_distribution",
        "conversion_funnel", "funnel_by_category", "funnel_by_day", "daily_active_users", "top_products",
        "category_penetration", "repurchase_rate", "long_tail_share", "long_tail_by_category",
        "cumulative_sales_curve", "item_sales_gini", "top_items_per_category", "item_category_conflicts",
        "item_conversion", "cart_abandonment", "category_behavior_summary", "hourly_pattern", "daily_conversion",
        "weekday_purchases", "weekday_purchases_per_day", "purchase_frequency", "repeat_buyer_split",
        "top_categories_by_hour", "daily_top_items", "weekday_hour_heatmap", "category_daily_trend",
        "behavior_rollup", "daypart_conversion", "event_quality_summary", "invalid_behavior_values",
        "duplicate_event_rows", "bot_users", "user_activity_profile", "cohort_retention",
        "new_vs_returning_daily", "rolling_7day_active_users", "dau_mau_ratio", "purchase_intervals",
        "one_time_buyer_recall", "churned_buyers", "user_category_diversity", "time_to_first_purchase",
        "user_sessions", "ordered_item_funnel", "view_to_purchase_latency", "approx_daily_active_users",
        "approx_dataset_profile", "approx_item_sales_quantiles", "approx_category_penetration",
        "sampled_behavior_share", "heavy_hitter_items"]


@pytest.mark.parametrize("name", LAZY)
def test_building_starts_no_job_and_uses_no_python(spark, name):
    sc = spark.sparkContext
    group = f"build-{name}"
    sc.setJobGroup(group, "plan building")
    try:
        df = getattr(analyses, name)(spark, data_dir("sf0.01"))
        assert list(sc.statusTracker().getJobIdsForGroup(group)) == []
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(True)
    plan = buf.getvalue()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan, name
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, name

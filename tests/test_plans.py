"""Table-writing jobs: date-partitioned events, incremental loads, suites and the whole report."""

import os
import tempfile

import pytest

from compare import assert_same_rows
from conftest import data_dir, duck
from shoplens import cli
from shoplens.operators import audience, charts, cleaning, intake, products, purchases
from shoplens.operators.quality import judge_events
from shoplens.plans import analyses, loads, suites
from shoplens.plans.storage import job_dir
from shoplens.sources import delivered

SUITE_SQL = {
    "dataset_profile": audience.DATASET_PROFILE_SQL,
    "traffic_overview": audience.TRAFFIC_OVERVIEW_SQL,
    "behavior_distribution": audience.BEHAVIOR_DISTRIBUTION_SQL,
    "conversion_funnel": audience.CONVERSION_FUNNEL_SQL,
    "daily_active_users": audience.DAILY_ACTIVE_USERS_SQL,
    "top_products": products.TOP_PRODUCTS_SQL,
    "category_penetration": products.CATEGORY_PENETRATION_SQL,
    "repurchase_rate": products.REPURCHASE_RATE_SQL,
    "long_tail_share": products.LONG_TAIL_SHARE_SQL,
    "cumulative_sales_curve": products.CUMULATIVE_SALES_CURVE_SQL,
    "hourly_pattern": purchases.HOURLY_PATTERN_SQL,
    "daily_conversion": purchases.DAILY_CONVERSION_SQL,
    "weekday_purchases": purchases.WEEKDAY_PURCHASES_SQL,
    "purchase_frequency": purchases.PURCHASE_FREQUENCY_SQL,
    "repeat_buyer_split": purchases.REPEAT_BUYER_SPLIT_SQL,
    "top_categories_by_hour": purchases.TOP_CATEGORIES_BY_HOUR_SQL,
    "chart_behavior_share": charts.CHART_BEHAVIOR_SHARE_SQL,
    "chart_daily_active": charts.CHART_DAILY_ACTIVE_SQL,
    "chart_hourly_activity": charts.CHART_HOURLY_ACTIVITY_SQL,
    "chart_weekday_purchases": charts.CHART_WEEKDAY_PURCHASES_SQL,
    "chart_conversion_trend": charts.CHART_CONVERSION_TREND_SQL,
}


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_events_by_date_table_is_clean_events_and_idempotent(spark, folder):
    d, root = data_dir(folder), tempfile.mkdtemp()
    first = rows(loads.events_by_date_table(spark, d, root))
    second = loads.events_by_date_table(spark, d, root)
    assert second.columns == list(cleaning.LABELLED_COLUMNS)
    expected = duck(d).sql(cleaning.CLEAN_EVENTS_SQL).fetchall()
    assert_same_rows(first, expected)
    assert_same_rows(rows(second), expected)


@pytest.mark.parametrize("folder,per_batch", [("sf0.01", 2), ("sf0.1", 16)])
def test_incremental_file_load_matches_oracle_and_survives_restart(spark, folder, per_batch):
    d, root = data_dir(folder), tempfile.mkdtemp()
    expected = duck(d).sql(loads.INCREMENTAL_FILE_LOAD_SQL).fetchall()
    calls = []

    def stop_after_first(batch):
        calls.append(1)
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        loads.incremental_file_load(spark, d, root, files_per_batch=per_batch, on_batch=stop_after_first)
    assert calls == [1]
    resumed = loads.incremental_file_load(spark, d, root, files_per_batch=per_batch)
    assert resumed.columns == list(loads.LOADED_COLUMNS)
    assert_same_rows(rows(resumed), expected)
    again = loads.incremental_file_load(spark, d, root, files_per_batch=per_batch)
    assert_same_rows(rows(again), expected)
    ledger = {r["file_name"]: r["status"] for r in loads.load_ledger(spark, d, root).collect()}
    statuses = dict(duck(d).sql("""
        WITH r AS (SELECT file_name, count(*) AS n, sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS h
                   FROM behavior_csv GROUP BY 1)
        SELECT m.file_name, CASE WHEN r.n = m.line_count AND (m.sha256 IS NULL OR m.sha256 = r.h)
                                 THEN 'complete' ELSE 'held_back' END
        FROM csv_manifest m LEFT JOIN r USING (file_name)""").fetchall())
    assert set(ledger) == set(statuses)
    assert {f for f, s in ledger.items() if s == "held_back"} == {f for f, s in statuses.items() if s == "held_back"}


@pytest.mark.parametrize("folder,per_batch", [("sf0.01", 1), ("sf0.1", 16)])
def test_daily_metrics_upsert_matches_oracle(spark, folder, per_batch):
    d, root = data_dir(folder), tempfile.mkdtemp()
    got = loads.daily_metrics_upsert(spark, d, root, files_per_batch=per_batch)
    rel = duck(d).sql(loads.DAILY_METRICS_UPSERT_SQL)
    assert got.columns == rel.columns
    assert_same_rows(rows(got), rel.fetchall(), ordered=True)


@pytest.mark.parametrize("suite,names", [
    (suites.behavior_suite, list(suites.BEHAVIOR_SUITE)),
    (suites.product_suite, list(suites.PRODUCT_SUITE)),
    (suites.purchase_suite, list(suites.PURCHASE_SUITE)),
])
def test_suites_write_each_result(spark, suite, names):
    d, root = data_dir("sf0.01"), tempfile.mkdtemp()
    got = rows(suite(spark, d, root))
    con = duck(d)
    assert [g[0] for g in got] == names
    for name, count in got:
        assert count == len(con.sql(SUITE_SQL[name]).fetchall()), name


def test_clickstream_report_runs_every_analysis_on_delivered_files(spark):
    d, root = data_dir("sf0.01"), tempfile.mkdtemp()
    got = rows(suites.clickstream_report(spark, d, root))
    assert [g[0] for g in got] == list(suites.REPORT)
    con = duck(d)
    con.execute("CREATE TABLE scanned AS " + intake.CSV_EVENT_SCAN_SQL)
    con.execute("DROP VIEW behavior_log")
    con.execute("CREATE VIEW behavior_log AS SELECT * FROM scanned")
    for name, count in got:
        assert count == len(con.sql(SUITE_SQL[name]).fetchall()), name
    assert spark.sql("SELECT count(*) FROM user_behavior").first()[0] > 0


@pytest.mark.parametrize("suite,sql", [
    (suites.behavior_suite, suites.BEHAVIOR_SUITE_SQL),
    (suites.product_suite, suites.PRODUCT_SUITE_SQL),
    (suites.purchase_suite, suites.PURCHASE_SUITE_SQL),
    (suites.clickstream_report, suites.CLICKSTREAM_REPORT_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_suite_row_counts_match_duckdb(spark, suite, sql, folder):
    d, root = data_dir(folder), tempfile.mkdtemp()
    got = suite(spark, d, root)
    rel = duck(d).sql(sql)
    assert got.columns == rel.columns
    assert_same_rows(rows(got), rel.fetchall(), ordered=True)


def _delivery(spark, folder, files):
    """Made-up delivery: file name to its time and lines, with a manifest of all files."""
    lines = [(name, i + 1, line) for name, (_, content) in files.items() for i, line in enumerate(content)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.mode("overwrite").parquet(
        f"{folder}/behavior_csv.parquet")
    sent = [(name, at, 0, len(content), None) for name, (at, content) in files.items()]
    (spark.createDataFrame(sent, "file_name string, at long, byte_size long, line_count long, sha256 string")
     .selectExpr("file_name", "timestamp_seconds(at) AS delivered_at", "byte_size", "line_count", "sha256")
     .write.mode("overwrite").parquet(f"{folder}/csv_manifest.parquet"))
    spark.createDataFrame([("zh", i, str(i)) for i in range(1, 8)], "lang string, weekday_num int, label string").write.mode(
        "overwrite").parquet(f"{folder}/weekday_labels.parquet")


def test_original_found_after_its_resend_is_not_loaded_again(spark):
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    event, other = "1,2,3,pv,1510000000", "4,2,3,buy,1510000000"
    _delivery(spark, folder, {"a-resend.csv": (20, [event])})
    assert loads.incremental_file_load(spark, folder, root).count() == 1
    assert loads.daily_metrics_upsert(spark, folder, root).first()["total_actions"] == 1
    _delivery(spark, folder, {"a-resend.csv": (20, [event]), "a.csv": (10, [event]), "b.csv": (30, [other])})
    assert sorted(r.file_name for r in loads.incremental_file_load(spark, folder, root).collect()) == ["a-resend.csv", "b.csv"]
    assert {r.file_name: r.status for r in loads.load_ledger(spark, folder, root).collect()}["a.csv"] == "resend"
    assert loads.daily_metrics_upsert(spark, folder, root).first()["total_actions"] == 2


def test_csv_folder_is_read_at_any_depth_by_the_line_rules(spark):
    folder = tempfile.mkdtemp()
    os.makedirs(f"{folder}/deep")
    with open(f"{folder}/deep/x.csv", "wb") as file:
        file.write("\ufeff1,2,3,pv,1510000000\r\n\n12\r\r,5,6,buy,1510000001\n7,8,9,cart,15\r\r\n".encode())
    got = sorted(map(tuple, delivered.read_event_csv(spark, folder).collect()), key=str)
    assert got == [(1, 2, 3, "pv", 1510000000), (7, 8, 9, "cart", None), (None, 5, 6, "buy", 1510000001)]


def test_report_on_a_folder_of_csv_files(spark, monkeypatch):
    d, source = data_dir("sf0.01"), tempfile.mkdtemp()
    con = duck(d)
    for name, text in con.sql("""SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_no)
                                 FROM behavior_csv GROUP BY 1""").fetchall():
        os.makedirs(os.path.dirname(f"{source}/{name}"), exist_ok=True)
        with open(f"{source}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    shown = {}
    monkeypatch.setattr(cli.suites, "write_result", lambda result, path, fmt: shown.update(result.collect()))
    monkeypatch.setattr(cli.SparkSession.Builder, "getOrCreate", lambda self: spark)
    cli.main([source, "csv_folder_report", "--labels", f"{d}/weekday_labels.parquet", "--out", "unused"])
    assert len(shown) == len(suites.HEADLINES) == 12
    sql = {"dataset_profile": audience.DATASET_PROFILE_SQL, "traffic_overview": audience.TRAFFIC_OVERVIEW_SQL,
           "conversion_funnel": audience.CONVERSION_FUNNEL_SQL, "long_tail_share": products.LONG_TAIL_SHARE_SQL,
           "repeat_buyer_split": purchases.REPEAT_BUYER_SPLIT_SQL}
    for metric, table, column, behavior in suites.HEADLINES:
        statement = sql[table].replace("FROM behavior_log", f"FROM ({intake.CSV_EVENT_SCAN_SQL}) AS scanned", 1)
        rows = con.sql(statement).df()
        rows = rows[rows.behavior_type == behavior] if behavior else rows
        assert shown[metric] == pytest.approx(float(rows[column].iloc[0])), metric
    assert spark.table("user_behavior").count() == shown["total_records"]


def test_events_set_aside_have_a_reason(spark):
    d, root = data_dir("sf0.1"), tempfile.mkdtemp()
    trusted = loads.trusted_events(spark, d, root)
    aside = spark.read.parquet(f"{job_dir(spark, 'trusted_events', d, root)}/set_aside")
    copies = dict(aside.groupBy("reason").sum("copies").collect())
    assert set(copies) == {"crawler", "repeated"}
    assert trusted.count() + sum(copies.values()) == analyses.cleaned(spark, d).count()
    # Judging the trusted events again changes nothing.
    again = judge_events(cleaning.clean_events(trusted))
    assert again.where("crawler or copies > 1").isEmpty()
    assert again.select(trusted.columns).exceptAll(trusted).isEmpty()


def test_number_of_batches_follows_lines_not_files(spark, monkeypatch):
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Made-up delivery of forty small files.
    _delivery(spark, folder, {f"{i:02}.csv": (i, [f"{i},2,3,pv,1510000000"] * 3) for i in range(40)})
    batches = []
    assert loads.incremental_file_load(spark, folder, root, on_batch=lambda b: batches.append(b.count())).count() == 120
    assert batches == [120]
    monkeypatch.setattr(loads, "BATCH_LINES", 60)
    batches.clear()
    assert loads.incremental_file_load(spark, folder, tempfile.mkdtemp(), on_batch=lambda b: batches.append(b.count())).count() == 120
    assert batches == [60, 60]


def test_table_folders_do_not_grow_with_files(spark):
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Made-up delivery: every file has events of the same day.
    _delivery(spark, folder, {f"{i:02}.csv": (i, [f"{i},2,3,pv,1510000000"]) for i in range(20)})
    assert loads.daily_metrics_upsert(spark, folder, root).first()["dau"] == 20
    files = loads.incremental_file_load(spark, folder, root).inputFiles()
    assert len({os.path.dirname(f) for f in files}) == 1

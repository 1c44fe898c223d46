"""Streaming jobs over the feed equal DuckDB statements of their final results, and resume cleanly."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from conftest import data_dir, duck
from shoplens.plans.storage import job_dir
from shoplens.streaming import feed, published

SPARK_TO_DUCK = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
                 "date": "DATE", "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP WITH TIME ZONE"}

CASES = [
    ("stream_event_ingest", feed.stream_event_ingest, feed.STREAM_EVENT_INGEST_SQL),
    ("stream_hourly_behavior_counts", feed.stream_hourly_behavior_counts, feed.STREAM_HOURLY_BEHAVIOR_COUNTS_SQL),
    ("stream_daily_active_users", feed.stream_daily_active_users, feed.STREAM_DAILY_ACTIVE_USERS_SQL),
    ("stream_user_sessions", feed.stream_user_sessions, feed.STREAM_USER_SESSIONS_SQL),
    ("stream_arrival_lag", feed.stream_arrival_lag, feed.STREAM_ARRIVAL_LAG_SQL),
    ("stream_late_events", feed.stream_late_events, feed.STREAM_LATE_EVENTS_SQL),
    ("stream_sliding_top_items", feed.stream_sliding_top_items, feed.STREAM_SLIDING_TOP_ITEMS_SQL),
    ("stream_running_funnel", feed.stream_running_funnel, feed.STREAM_RUNNING_FUNNEL_SQL),
    ("stream_cart_reminders", feed.stream_cart_reminders, feed.STREAM_CART_REMINDERS_SQL),
    ("stream_closed_sessions", published.stream_closed_sessions, published.STREAM_CLOSED_SESSIONS_SQL),
    ("daily_metrics_versions", published.daily_metrics_versions, published.DAILY_METRICS_VERSIONS_SQL),
]


@pytest.fixture(scope="module")
def roots():
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_duckdb(spark, roots, folder, name, job, sql):
    d = data_dir(folder)
    root = roots.setdefault(folder, tempfile.mkdtemp())
    result = job(spark, d, root)
    rel = duck(d).sql(sql)
    assert result.columns == rel.columns
    assert [SPARK_TO_DUCK.get(t, t) for _, t in result.dtypes] == [str(t) for t in rel.types]
    assert_same_rows([tuple(r) for r in result.collect()], rel.fetchall())


def test_ingest_rerun_adds_nothing(spark):
    d, root = data_dir("sf0.01"), tempfile.mkdtemp()
    first = feed.stream_event_ingest(spark, d, root).count()
    second = feed.stream_event_ingest(spark, d, root).count()
    assert first == second > 0
    assert os.path.isdir(job_dir(spark, "stream_ingest", d, root))


def test_ingest_keeps_smallest_offset_across_batches(spark):
    # Made-up feed: event e1 is delivered three times across two files; e2 once with a bad behaviour.
    src = tempfile.mkdtemp()
    feed_dir = os.path.join(src, "event_feed.parquet")
    rows = [(10, 0, "e1", 1, 5, 7, "pv", 1510000000), (12, 1, "e2", 2, 6, 7, "PV", 1510000001),
            (11, 2, "e1", 1, 5, 7, "pv", 1510000000)]
    later = [(20, 3, "e1", 1, 5, 7, "pv", 1510000000), (21, 3, "e3", 3, 6, 8, "buy", 1510000100)]
    schema = ("feed_offset bigint, feed_partition int, event_id string, user_id bigint, item_id bigint, "
              "category_id bigint, behavior_type string, timestamp bigint")

    def write(part, data):
        df = spark.createDataFrame(data, schema).selectExpr(
            "feed_offset", "feed_partition", "timestamp_seconds(timestamp + feed_offset) AS arrival_ts", "event_id",
            "user_id", "item_id", "category_id", "behavior_type", "timestamp")
        df.coalesce(1).write.mode("append").parquet(feed_dir)

    root = tempfile.mkdtemp()
    write(0, rows)
    assert sorted((r.event_id, r.feed_offset) for r in feed.stream_event_ingest(spark, src, root).collect()) == [
        ("e1", 10)]
    write(1, later)
    got = sorted((r.event_id, r.feed_offset) for r in feed.stream_event_ingest(spark, src, root).collect())
    assert got == [("e1", 10), ("e3", 21)]
    # A file found late with smaller offsets: one new event, and an earlier delivery of a known one.
    write(2, [(5, 4, "e4", 4, 6, 8, "pv", 1510000200), (19, 4, "e3", 3, 6, 8, "buy", 1510000100)])
    got = sorted((r.event_id, r.feed_offset) for r in feed.stream_event_ingest(spark, src, root).collect())
    assert got == [("e1", 10), ("e3", 19), ("e4", 5)]


def test_late_found_deliveries_move_events_between_arrival_days(spark):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    feed_dir = os.path.join(src, "event_feed.parquet")
    os.makedirs(feed_dir)
    con, delivered = duckdb.connect(), os.path.join(data_dir("sf0.01"), "event_feed.parquet")
    # The repeated deliveries are found first.
    for part, which in enumerate(("> 1", "= 1")):
        con.execute(f"""COPY (SELECT * FROM read_parquet('{delivered}')
            QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY feed_offset) {which})
            TO '{feed_dir}/part-{part}.parquet' (FORMAT parquet)""")
        got = [tuple(row) for row in feed.stream_arrival_lag(spark, src, root).collect()]
        con.execute(f"CREATE OR REPLACE VIEW event_feed AS SELECT * FROM read_parquet('{feed_dir}/*.parquet')")
        assert_same_rows(got, con.sql(feed.STREAM_ARRIVAL_LAG_SQL).fetchall(), ordered=True)
    corrections = spark.read.parquet(f"{job_dir(spark, 'stream_ingest', src, root)}/corrections")
    assert corrections.count() > 0


@pytest.mark.parametrize("job,sql", [(published.stream_closed_sessions, published.STREAM_CLOSED_SESSIONS_SQL),
                                     (published.daily_metrics_versions, published.DAILY_METRICS_VERSIONS_SQL)])
def test_what_was_published_stays_as_the_feed_grows(spark, job, sql):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    feed_dir = os.path.join(src, "event_feed.parquet")
    whole = pq.read_table(os.path.join(data_dir("sf0.01"), "event_feed.parquet")).sort_by([("arrival_ts", "ascending"), ("feed_offset", "ascending")])
    before = set()
    for part in range(3):
        start, end = (len(whole) * n // 3 for n in (part, part + 1))
        os.makedirs(feed_dir, exist_ok=True)
        pq.write_table(whole.slice(start, end - start), os.path.join(feed_dir, f"part-{part}.parquet"))
        got = {tuple(row) for row in job(spark, src, root).collect()}
        assert len(got) > len(before)
        if part < 2:
            # The day on which the part ends goes on in the next one.
            last_day = max(row[1] for row in got) if job is published.daily_metrics_versions else None
            before |= {row for row in got if row[1] != last_day}
        assert before <= got
    assert_same_rows(list(got), duck(data_dir("sf0.01")).sql(sql).fetchall())

"""Each analysis equals its DuckDB statement of the same result, on clean and odd tables."""

import tempfile

import pytest

from conftest import data_dir, duck
from compare import assert_same_rows
from shoplens.operators import (audience, purchases, quality,
                                )
from shoplens.operators import intake
from shoplens.plans import intake as intake_jobs
from shoplens.plans import loads, suites
from shoplens.plans.storage import job_dir

SPARK_TO_DUCK = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR", "boolean": "BOOLEAN",
                 "date": "DATE", "timestamp_ntz": "TIMESTAMP", "array<bigint>": "BIGINT[]"}


INTAKE_CASES = [
    ("csv_event_scan", intake_jobs.csv_event_scan, intake.CSV_EVENT_SCAN_SQL),
    ("raw_line_quarantine", intake_jobs.raw_line_quarantine, intake.RAW_LINE_QUARANTINE_SQL),
    ("manifest_reconciliation", intake_jobs.manifest_reconciliation, intake.MANIFEST_RECONCILIATION_SQL),
    ("redelivered_files", intake_jobs.redelivered_files, intake.REDELIVERED_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,job,sql", INTAKE_CASES, ids=[c[0] for c in INTAKE_CASES])
def test_intake_matches_duckdb(spark, folder, name, job, sql):
    d = data_dir(folder)
    result = job(spark, d)
    rel = duck(d).sql(sql)
    assert result.columns == rel.columns
    assert [SPARK_TO_DUCK.get(t, t) for _, t in result.dtypes] == [str(t) for t in rel.types]
    assert_same_rows([tuple(r) for r in result.collect()], rel.fetchall())


def test_result_sink_round_trips(spark):
    d, root = data_dir("sf0.01"), tempfile.mkdtemp()
    got = suites.result_sink(spark, d, root)
    expected = duck(d).sql(audience.DAILY_ACTIVE_USERS_SQL).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], expected, ordered=True)
    csv = spark.read.option("header", "true").schema(got.schema).csv(
        f"{job_dir(spark, 'result_sink', d, root)}/daily_active_users_csv")
    assert_same_rows([tuple(r) for r in csv.collect()], expected)

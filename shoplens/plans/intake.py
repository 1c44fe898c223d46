"""Intake jobs over delivered CSV files: scanning, quarantine and delivery checks."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import intake
from shoplens.plans.storage import job_dir
from shoplens.sources.delivered import parse_event_lines
from shoplens.sources.tables import read_table


def csv_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event rows of every delivered file, resent copies included, parsed leniently."""
    return parse_event_lines(read_table(spark, data_dir, "behavior_csv"))


def raw_line_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write rejected lines with their reason to one table and accepted lines unchanged to another.

    Returns where the rejected lines stand and why. Both tables, ``quarantine`` and ``accepted``,
    are overwritten on every run, so reruns never double them.
    """
    base = job_dir(spark, "raw_line_quarantine", data_dir, root)
    lines = read_table(spark, data_dir, "behavior_csv")
    intake.rejected_lines(lines).write.mode("overwrite").parquet(f"{base}/quarantine")
    intake.accepted_lines(lines).write.mode("overwrite").parquet(f"{base}/accepted")
    return spark.read.parquet(f"{base}/quarantine").select("file_name", "line_no", "reason")


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.manifest_reconciliation(read_table(spark, data_dir, "csv_manifest"),
                                          read_table(spark, data_dir, "behavior_csv"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.redelivered_files(read_table(spark, data_dir, "behavior_csv"),
                                    read_table(spark, data_dir, "csv_manifest"))

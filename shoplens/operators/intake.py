"""Checks on delivered CSV files: line quarantine, manifest reconciliation and resent copies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.constants import BEHAVIORS, CSV_HEADER, LOG_END, LOG_START
from shoplens.sources.delivered import NUMBER, field_at, file_digests, line_text, split_fields

def line_verdicts(lines: DataFrame, start: int = LOG_START, end: int = LOG_END) -> DataFrame:
    """Every non-blank delivered line with ``reason``: the first rule it breaks, or NULL.

    Rules in order: ``header`` (the column names), ``field_count`` (not five fields),
    ``bad_number`` (a non-empty id or timestamp field that is not a 64-bit integer),
    ``timestamp`` (empty or outside the bounds) and ``behavior`` (not an exact code).
    A byte-order mark and one trailing carriage return are removed from every line first.
    """
    text = line_text(F.col("line"), F.lit(True))
    staged = lines.select("file_name", "line_no", "line", text.alias("_text")).where(F.col("_text") != "")
    staged = staged.withColumn("_f", split_fields(F.col("_text")))

    def bad_number(pos):
        f = field_at(F.col("_f"), pos)
        return (f != "") & (~f.rlike(NUMBER) | f.try_cast("bigint").isNull())

    ts = field_at(F.col("_f"), 5)
    reason = (F.when(F.col("_text") == F.lit(CSV_HEADER), F.lit("header"))
              .when(F.size("_f") != 5, F.lit("field_count"))
              .when(bad_number(1) | bad_number(2) | bad_number(3) | bad_number(5), F.lit("bad_number"))
              .when((ts == "") | ~ts.try_cast("bigint").between(start, end), F.lit("timestamp"))
              .when(~field_at(F.col("_f"), 4).isin(*BEHAVIORS), F.lit("behavior")))
    return staged.select("file_name", "line_no", "line", reason.alias("reason"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line, reason)`` for every line the cleaning would lose or misread."""
    return line_verdicts(lines).where(F.col("reason").isNotNull())


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines that pass every rule, unchanged."""
    return line_verdicts(lines).where(F.col("reason").isNull()).select("file_name", "line_no", "line")


def manifest_reconciliation(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file listed or received: expected and received lines and a status.

    Status is the first of ``missing``, ``unlisted``, ``short``, ``long``, ``corrupt`` (a given
    checksum that differs from the SHA-256 of the received content), else ``ok``.
    """
    listed = manifest.groupBy("file_name").agg(
        F.max("line_count").alias("expected_lines"), F.max("sha256").alias("sha256_sent"))
    digests = file_digests(lines)
    both = listed.join(digests, "file_name", "full")
    status = (F.when(F.col("received_lines").isNull(), F.lit("missing"))
              .when(F.col("expected_lines").isNull(), F.lit("unlisted"))
              .when(F.col("received_lines") < F.col("expected_lines"), F.lit("short"))
              .when(F.col("received_lines") > F.col("expected_lines"), F.lit("long"))
              .when(F.col("sha256_sent").isNotNull() & (F.col("sha256_sent") != F.col("sha256")), F.lit("corrupt"))
              .otherwise(F.lit("ok")))
    return both.select("file_name", "expected_lines",
                       F.coalesce("received_lines", F.lit(0)).alias("received_lines"),
                       status.alias("status")).orderBy("file_name")


def redelivered_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Received files whose whole content equals another file's, with the copy to keep.

    Files are grouped by the SHA-256 of their content and their line count. ``first_file`` is
    the group's earliest delivery in the manifest (unlisted files last, then by name).
    """
    digests = file_digests(lines)
    delivered = manifest.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    files = digests.join(delivered, "file_name", "left")
    group = Window.partitionBy("sha256", "received_lines")
    first = F.min_by(F.col("file_name"),
                     F.struct(F.col("delivered_at").isNull(), F.col("delivered_at"), F.col("file_name"))).over(group)
    return (files.select("file_name", first.alias("first_file"), F.count(F.lit(1)).over(group).alias("copies"))
            .where(F.col("copies") > 1).orderBy("file_name"))


RAW_LINE_QUARANTINE_SQL = """
WITH t AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text
  FROM behavior_csv
),
f AS (
  SELECT file_name, line_no, text,
         list_transform(string_split(text, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN x[2:length(x) - 1] ELSE x END) AS fs
  FROM t WHERE text <> ''
),
v AS (
  SELECT file_name, line_no, CASE
    WHEN text = 'user_id,item_id,category_id,behavior_type,timestamp' THEN 'header'
    WHEN len(fs) <> 5 THEN 'field_count'
    WHEN list_bool_or([fs[i] <> '' AND (NOT regexp_full_match(fs[i], '-?[0-9]+') OR TRY_CAST(fs[i] AS BIGINT) IS NULL)
                       FOR i IN [1, 2, 3, 5]]) THEN 'bad_number'
    WHEN fs[5] = '' OR TRY_CAST(fs[5] AS BIGINT) NOT BETWEEN 1509465600 AND 1514764800 THEN 'timestamp'
    WHEN fs[4] NOT IN ('pv', 'cart', 'fav', 'buy') THEN 'behavior'
  END AS reason FROM f
)
SELECT file_name, line_no, reason FROM v WHERE reason IS NOT NULL
"""

CSV_EVENT_SCAN_SQL = """
WITH t AS (
  SELECT file_name, line_no,
         regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^' || chr(65279), '') ELSE line END,
                        chr(13) || '$', '') AS text
  FROM behavior_csv
),
f AS (
  SELECT list_transform(string_split(text, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN x[2:length(x) - 1] ELSE x END) AS fs
  FROM t WHERE text <> ''
)
SELECT CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(fs[2], '-?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS item_id,
       CASE WHEN regexp_full_match(fs[3], '-?[0-9]+') THEN TRY_CAST(fs[3] AS BIGINT) END AS category_id,
       nullif(fs[4], '') AS behavior_type,
       CASE WHEN regexp_full_match(fs[5], '-?[0-9]+') THEN TRY_CAST(fs[5] AS BIGINT) END AS "timestamp"
FROM f
"""

MANIFEST_RECONCILIATION_SQL = """
WITH r AS (
  SELECT file_name, count(*) AS received_lines,
         sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS digest
  FROM behavior_csv GROUP BY file_name
),
m AS (SELECT file_name, max(line_count) AS expected_lines, max(sha256) AS sha FROM csv_manifest GROUP BY file_name)
SELECT file_name, m.expected_lines, coalesce(r.received_lines, 0) AS received_lines,
       CASE WHEN r.file_name IS NULL THEN 'missing'
            WHEN m.file_name IS NULL THEN 'unlisted'
            WHEN r.received_lines < m.expected_lines THEN 'short'
            WHEN r.received_lines > m.expected_lines THEN 'long'
            WHEN m.sha IS NOT NULL AND m.sha <> r.digest THEN 'corrupt'
            ELSE 'ok' END AS status
FROM m FULL JOIN r USING (file_name) ORDER BY file_name
"""

REDELIVERED_FILES_SQL = """
WITH c AS (
  SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS content, count(*) AS n
  FROM behavior_csv GROUP BY file_name
),
d AS (SELECT file_name, min(delivered_at) AS delivered_at FROM csv_manifest GROUP BY file_name),
j AS (SELECT c.*, d.delivered_at FROM c LEFT JOIN d USING (file_name))
SELECT file_name,
       first_value(file_name) OVER (PARTITION BY content, n ORDER BY delivered_at NULLS LAST, file_name) AS first_file,
       count(*) OVER (PARTITION BY content, n) AS copies
FROM j QUALIFY copies > 1 ORDER BY file_name
"""

"""Judge captured URLs by the list entries that were active when they were fetched."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_keys(url: Column) -> Column:
    """Every pattern that can match a URL: its host, each domain above it, and the host with each folder above the page.

    Keys are in lower case; user, port, query and fragment do not count. A URL without scheme and
    host, or NULL, has no keys.
    """
    url = F.lower(url)
    host = F.regexp_extract(url, r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    folders = F.filter(F.split(F.regexp_extract(url, r"^[^/?#]*//[^/?#]*([^?#]*)", 1), "/"), lambda x: x != "")
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    pages = F.transform(folders, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(folders, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, pages))).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Periods in which list entries hold: ``list_name``, ``pattern``, ``verdict``, ``valid_from`` and ``valid_to``.

    ``entries`` has dated changes: ``list_name``, ``pattern``, ``dated`` (a date) and ``verdict``,
    ``block`` or ``allow``; NULL takes the pattern off the list. Each change holds from its date
    until the pattern's next one in the list; the last one has no end (NULL). If one date has
    several changes, ``block`` wins over ``allow``, and both over a removal. Changes without
    pattern or date are ignored. Repeats are merged first, so a pattern has one row a day at most
    when its changes are put in order.
    """
    changes = (entries.where("pattern is not null and dated is not null")
               .withColumn("pattern", F.rtrim(F.lower("pattern"), F.lit("/")))
               .groupBy("list_name", "pattern", "dated").agg(F.max("verdict").alias("verdict")))
    order = Window.partitionBy("list_name", "pattern").orderBy("dated")
    return (changes.withColumn("valid_to", F.lead("dated").over(order)).where("verdict is not null")
            .select("list_name", "pattern", "verdict", F.col("dated").alias("valid_from"), "valid_to"))


def judge_urls(captures: DataFrame, entries: DataFrame, salts: int = 16) -> DataFrame:
    """``captures`` with the ``verdict``, ``pattern`` and ``list_name`` that decide each of them.

    A capture (``url``, ``fetched_on``, any other columns) is held against the entries active on
    that date whose pattern is its host, a domain above it, or its host with a folder above the
    page. The longest pattern decides; between equally long ones ``block`` wins, then the last
    list by name. Captures that no entry matches, and those without URL or date, get NULLs. Every
    row comes back once. Each URL is judged once a day however often it was captured. Columns of
    ``captures`` with the names of the three are replaced; all others are kept.

    One domain can hold a third of all captures. So every entry is sent to ``salts`` places, and each URL
    looks its patterns up in the one that its hash names.
    """
    asked = captures.select("url", "fetched_on").where("url is not null and fetched_on is not null").distinct()
    salt = F.pmod(F.xxhash64("url", "fetched_on"), F.lit(salts)).cast("int").alias("salt")
    keys = asked.select("url", "fetched_on", salt, F.explode(url_keys(F.col("url"))).alias("pattern"))
    periods = validity_intervals(entries).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    active = keys.join(periods, ["pattern", "salt"]).where(
        "fetched_on >= valid_from and (valid_to is null or fetched_on < valid_to)")
    best = F.max(F.struct(F.length("pattern").alias("size"), "verdict", "list_name", "pattern"))
    # Names of their own, so that no column of the captures can clash with them.
    decided = active.groupBy(F.col("url").alias("_judged_url"), F.col("fetched_on").alias("_judged_on")).agg(best.alias("_judged"))
    others = [F.col(f"`{c}`") for c in captures.columns if c not in ("verdict", "pattern", "list_name")]
    same = (F.col("url") == F.col("_judged_url")) & (F.col("fetched_on") == F.col("_judged_on"))
    return captures.select(*others).join(decided, same, "left").select(
        *others, *[F.col(f"_judged.{c}").alias(c) for c in ("verdict", "pattern", "list_name")])

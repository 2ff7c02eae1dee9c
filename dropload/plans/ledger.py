"""The fetch ledger and feed landing.

The transfer step selects each day's feed files, lands their bytes in a dated
raw table and records every attempt in a ledger.  Here a landing attempt is a
single Spark write that carries both the payload and its ledger row, so a
stop at any moment leaves either a committed attempt or nothing; a restart
computes the pending files from what is committed and never lands a file twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.plans import manifest
from dropload.plans.manifest import classify, listing
from dropload.session import load_table, path_exists
from dropload.sources.drop import distinct_payloads, read_deliveries

KEYS = ["rel_path", "load_date"]
LEDGER_KEYS = ["rel_path", "load_date", "attempt"]


def distinct_attempts(log: DataFrame) -> DataFrame:
    """Ledger rows once each (rows logged twice are copies)."""
    return log.dropDuplicates(LEDGER_KEYS)


def attempt_summary(log: DataFrame) -> DataFrame:
    """Per (rel_path, load_date): attempts, failures, ok flags, ok bytes and the last attempt."""
    ok = F.col("status") == "ok"
    return distinct_attempts(log).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("attempt").cast("int").alias("attempts"),
        F.sum(F.when(ok, 0).otherwise(1)).alias("failures"),
        F.max(ok).alias("any_ok"),
        F.max(F.when(ok & (F.col("attempt") == 1), True).otherwise(False)).alias("first_ok"),
        F.max("attempt").alias("max_attempt"),
        F.max(F.when(ok, F.col("bytes"))).alias("ok_bytes"),
        F.max(F.struct("attempt", "status", "error")).alias("last"),
    )


def build_retry_pending(log: DataFrame) -> DataFrame:
    s = attempt_summary(log).filter(~F.col("any_ok"))
    return s.select(*KEYS, "attempts", F.col("last.status").alias("last_status"), F.col("last.error").alias("last_error"))


def retry_pending(spark: SparkSession, tables: str) -> DataFrame:
    return build_retry_pending(load_table(spark, tables, "fetch_log"))


def fetch_attempt_summary(spark: SparkSession, tables: str) -> DataFrame:
    s = attempt_summary(load_table(spark, tables, "fetch_log"))
    s = classify(s, load_table(spark, tables, "feed_rules"))
    return s.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("bigint").alias("attempts"),
        F.sum("failures").cast("bigint").alias("failures"),
        F.sum(F.col("first_ok").cast("int")).cast("bigint").alias("first_try"),
        F.sum((F.col("any_ok") & ~F.col("first_ok")).cast("int")).cast("bigint").alias("after_retry"),
        F.sum((~F.col("any_ok")).cast("int")).cast("bigint").alias("never"),
        F.max("max_attempt").cast("int").alias("max_attempt"),
    )


def landing_ledger_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Files whose ledger and landed records disagree, with the first disagreement."""
    led = attempt_summary(load_table(spark, tables, "fetch_log")).select(
        *KEYS, F.lit(True).alias("in_log"), "any_ok", "ok_bytes"
    )
    files = classify(listing(spark, tables).select(*KEYS, "bytes"), load_table(spark, tables, "feed_rules"))
    files = files.select(*KEYS, F.col("bytes").alias("present_bytes"), F.col("feed").isNotNull().alias("matched"))
    u = led.join(files, KEYS, "full_outer").filter(F.col("in_log").isNotNull() | F.col("matched"))
    logged_ok = F.coalesce(F.col("any_ok"), F.lit(False))
    present = F.col("present_bytes").isNotNull()
    state = (
        F.when(~logged_ok & ~present, "failed")
        .when(~logged_ok & present, "landed_without_ok")
        .when(logged_ok & ~present, "ok_but_missing")
        .when(F.col("ok_bytes").isNull() | (F.col("ok_bytes") > F.col("present_bytes")), "short")
        .otherwise("consistent")
    )
    return u.select(*KEYS, state.alias("state"), "ok_bytes", "present_bytes").filter(F.col("state") != "consistent")


def feed_files(spark: SparkSession, tables: str, load_dates=None) -> DataFrame:
    """Distinct deliveries that match a feed, with their payloads."""
    drop = read_deliveries(spark, f"{tables.rstrip('/')}/drop_files.parquet")
    if load_dates:
        drop = drop.filter(F.col("load_date").isin([F.lit(d).cast("date") for d in load_dates]))
    files = classify(distinct_payloads(drop), load_table(spark, tables, "feed_rules"))
    return files.filter(F.col("feed").isNotNull())


def build_feed_landing(files: DataFrame) -> DataFrame:
    return files.select(
        "load_date", "rel_path", "feed", F.octet_length("content").cast("bigint").alias("length"),
        F.md5("content").alias("md5"),
    )


def feed_landing(spark: SparkSession, tables: str) -> DataFrame:
    return build_feed_landing(feed_files(spark, tables))


def copy_fetch(files: DataFrame) -> DataFrame:
    """The default fetch: the payload is already in the delivery table, so a copy succeeds.

    A fetch function maps pending files (load_date, rel_path, feed, length,
    content) to attempts with ``status`` ('ok', 'timeout' or 'error'),
    ``error``, ``bytes``, ``md5`` and ``content`` (null unless ok).
    """
    return files.select(
        "load_date", "rel_path", "feed",
        F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error"),
        F.octet_length("content").cast("bigint").alias("bytes"), F.md5("content").alias("md5"), "content",
    )


def _committed(spark: SparkSession, target: str) -> DataFrame | None:
    return spark.read.parquet(target) if path_exists(spark, target) else None


def run_feed_landing(
    spark: SparkSession,
    tables: str,
    target: str,
    load_dates=None,
    max_attempts: int = 3,
    fetch=copy_fetch,
    files: DataFrame | None = None,
) -> DataFrame:
    """Land the feed files of ``load_dates`` (all days when None) in ``target``.

    Each pass fetches the files without a committed 'ok' attempt and writes
    payload and ledger fields together, in one job, under
    ``load_date=``/``attempt_id=`` folders; failed files are retried on the next
    pass, for at most ``max_attempts`` passes.  Rerunning, or restarting after a
    stop, continues from the committed attempts, so no file lands twice.
    Returns the landed table: one row per landed file.
    """
    todo = files if files is not None else feed_files(spark, tables, load_dates)
    todo = todo.select("load_date", "rel_path", "feed", "length", "content")
    for _ in range(max_attempts):
        done = _committed(spark, target)
        pending, tries = todo, F.lit(1)
        if done is not None:
            ok = done.filter(F.col("status") == "ok").select(*KEYS)
            pending = todo.join(ok, KEYS, "left_anti")
            past = done.groupBy(*KEYS).agg(F.max("attempt").alias("_past"))
            pending = pending.join(past, KEYS, "left")
            tries = F.coalesce(F.col("_past"), F.lit(0)) + 1
        pending = pending.withColumn("attempt", tries.cast("int")).filter(F.col("attempt") <= max_attempts)
        if pending.limit(1).count() == 0:
            break
        out = fetch(pending.drop("attempt")).join(pending.select(*KEYS, "attempt"), KEYS)
        out = out.withColumn("content", F.when(F.col("status") == "ok", F.col("content")))
        out = out.withColumn("attempt_id", F.lit(uuid.uuid4().hex))
        out.write.mode("append").partitionBy("load_date", "attempt_id").parquet(target)
    done = _committed(spark, target)
    if done is None:
        return spark.createDataFrame([], "load_date date, rel_path string, feed string, length bigint, md5 string")
    return landed_view(done)


def landed_view(committed: DataFrame) -> DataFrame:
    """The landed table: each file's single landed attempt."""
    return committed.filter(F.col("status") == "ok").select("load_date", "rel_path", "feed", F.col("bytes").alias("length"), "md5")


def ledger_view(committed: DataFrame) -> DataFrame:
    """Ledger rows (one per attempt) in the fetch-log shape."""
    return committed.select("rel_path", "load_date", "attempt", "status", "error", "bytes")


# Reference SQL (DuckDB) over the fetch_log table.
RETRY_PENDING_SQL = """
WITH l AS (SELECT DISTINCT ON (rel_path, load_date, attempt) * FROM fetch_log),
g AS (SELECT rel_path, load_date, count(DISTINCT attempt)::INTEGER AS attempts, max(attempt) AS top
      FROM l GROUP BY rel_path, load_date HAVING NOT bool_or(status = 'ok'))
SELECT g.rel_path, g.load_date, g.attempts, l.status AS last_status, l.error AS last_error
FROM g JOIN l ON l.rel_path = g.rel_path AND l.load_date = g.load_date AND l.attempt = g.top
"""

FETCH_ATTEMPT_SUMMARY_SQL = f"""
WITH l AS (SELECT DISTINCT ON (rel_path, load_date, attempt) * FROM fetch_log),
f AS (SELECT rel_path, load_date, count(*) AS rows, sum(CASE WHEN status = 'ok' THEN 0 ELSE 1 END) AS failures,
             bool_or(status = 'ok') AS any_ok, bool_or(status = 'ok' AND attempt = 1) AS first_ok, max(attempt) AS top
      FROM l GROUP BY rel_path, load_date),
m AS (SELECT f.*, (SELECT r.feed FROM {manifest.FEED_REGEX_SQL} r WHERE regexp_full_match(f.rel_path, r.re)
                   ORDER BY r.position LIMIT 1) AS feed FROM f)
SELECT feed, count(*) AS files, sum(rows)::BIGINT AS attempts, sum(failures)::BIGINT AS failures,
       sum(CASE WHEN first_ok THEN 1 ELSE 0 END)::BIGINT AS first_try,
       sum(CASE WHEN any_ok AND NOT first_ok THEN 1 ELSE 0 END)::BIGINT AS after_retry,
       sum(CASE WHEN any_ok THEN 0 ELSE 1 END)::BIGINT AS never, max(top)::INTEGER AS max_attempt
FROM m GROUP BY feed
"""

LANDING_LEDGER_RECONCILE_SQL = f"""
WITH l AS (SELECT DISTINCT ON (rel_path, load_date, attempt) * FROM fetch_log),
g AS (SELECT rel_path, load_date, bool_or(status = 'ok') AS logged_ok,
             max(CASE WHEN status = 'ok' THEN bytes END) AS ok_bytes FROM l GROUP BY rel_path, load_date),
d AS (SELECT DISTINCT ON (rel_path, load_date) rel_path, load_date, octet_length(content)::BIGINT AS present_bytes,
             EXISTS (SELECT 1 FROM {manifest.FEED_REGEX_SQL} r WHERE regexp_full_match(rel_path, r.re)) AS matched
      FROM drop_files),
u AS (SELECT coalesce(g.rel_path, d.rel_path) AS rel_path, coalesce(g.load_date, d.load_date) AS load_date,
             coalesce(g.logged_ok, false) AS logged_ok, g.ok_bytes, d.present_bytes,
             g.rel_path IS NOT NULL AS in_log, coalesce(d.matched, false) AS matched
      FROM g FULL OUTER JOIN d ON g.rel_path = d.rel_path AND g.load_date = d.load_date)
SELECT rel_path, load_date,
  CASE WHEN NOT logged_ok AND present_bytes IS NULL THEN 'failed'
       WHEN NOT logged_ok THEN 'landed_without_ok'
       WHEN present_bytes IS NULL THEN 'ok_but_missing'
       WHEN ok_bytes IS NULL OR ok_bytes > present_bytes THEN 'short' END AS state,
  ok_bytes, present_bytes
FROM u WHERE (in_log OR matched)
  AND NOT (logged_ok AND present_bytes IS NOT NULL AND ok_bytes IS NOT NULL AND ok_bytes <= present_bytes)
"""

FEED_LANDING_SQL = f"""
WITH f AS (SELECT DISTINCT ON (rel_path, load_date) rel_path, load_date, content FROM drop_files)
SELECT load_date, rel_path,
  (SELECT r.feed FROM {manifest.FEED_REGEX_SQL} r WHERE regexp_full_match(f.rel_path, r.re) ORDER BY r.position LIMIT 1) AS feed,
  octet_length(content)::BIGINT AS length, md5(content) AS md5
FROM f WHERE EXISTS (SELECT 1 FROM {manifest.FEED_REGEX_SQL} r WHERE regexp_full_match(f.rel_path, r.re))
"""

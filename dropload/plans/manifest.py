"""Manifest reports over the delivery listing: names, feeds, routes, lateness.

These read only file metadata plus the payload length, so the Parquet scan
prunes to a few columns and no payload is shuffled.  Rule tables (feeds,
routes) are configuration: when their size is proven small they are inlined
as a CASE expression or broadcast; beyond the bound the same logic runs as a
shuffled equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.functions.paths import extension, file_name, folder, glob_regex, glob_to_regex, name_prefix
from dropload.functions.stamps import load_stamp
from dropload.operators.lookup import MAX_INLINE_RULES, bounded_rows, maybe_broadcast
from dropload.session import load_table
from dropload.sources.drop import delivery_days, distinct_files
from dropload.sources.listing import list_folder

KEYS = ["rel_path", "load_date"]


def listing(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (rel_path, load_date) with listed size, bytes present and file time."""
    drop = load_table(spark, tables, "drop_files")
    small = drop.select(
        "rel_path", "load_date", "modified", F.col("length").alias("listed_length"),
        F.octet_length("content").cast("bigint").alias("bytes"),
    )
    return distinct_files(small)


def with_name_parts(df: DataFrame) -> DataFrame:
    name = file_name(F.col("rel_path"))
    return df.withColumn("folder", folder(F.col("rel_path"))).withColumn("file_name", name).withColumn(
        "prefix", name_prefix(name)
    ).withColumn("extension", extension(name))


def file_manifest(spark: SparkSession, tables: str) -> DataFrame:
    m = with_name_parts(listing(spark, tables))
    return m.select("rel_path", "load_date", "folder", "file_name", "prefix", "extension", "listed_length", "bytes", "modified")


def build_extension_filter(files: DataFrame, extensions: list[str]) -> DataFrame:
    name = F.lower(file_name(F.col("rel_path")))
    ext = None
    for e in extensions:
        hit = name.endswith(e.lower())
        ext = F.when(hit, F.lit(e)) if ext is None else ext.when(hit, F.lit(e))
    return files.withColumn("ext", ext).filter(F.col("ext").isNotNull())


def extension_filter(spark: SparkSession, tables: str, extensions=(".dbf", ".xlsx")) -> DataFrame:
    return build_extension_filter(listing(spark, tables), list(extensions)).select("rel_path", "load_date", "ext")


def build_prefix_route(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Dataset for each file by the first four characters of its name (case-sensitive)."""
    named = files.withColumn("prefix", name_prefix(file_name(F.col("rel_path"))))
    routed = named.join(maybe_broadcast(routes.select("prefix", "dataset")), "prefix", "left")
    return routed.withColumn("routed", F.col("dataset").isNotNull())


def dbf_files(files: DataFrame) -> DataFrame:
    return files.filter(F.lower(file_name(F.col("rel_path"))).endswith(".dbf"))


def dbf_prefix_route(spark: SparkSession, tables: str) -> DataFrame:
    files = dbf_files(listing(spark, tables))
    return build_prefix_route(files, load_table(spark, tables, "dbf_routes")).select(
        "rel_path", "load_date", "prefix", "dataset", "routed"
    )


def feed_of(path: Column, rules: list) -> Column:
    """CASE expression giving the first rule (by position) whose glob matches ``path``."""
    ordered = sorted(rules, key=lambda r: r["position"])
    feed = pos = None
    for r in ordered:
        hit = path.rlike(glob_to_regex(r["pattern"]))
        feed = F.when(hit, F.lit(r["feed"])) if feed is None else feed.when(hit, F.lit(r["feed"]))
        pos = F.when(hit, F.lit(r["position"])) if pos is None else pos.when(hit, F.lit(r["position"]))
    if feed is None:
        return F.lit(None).cast("string"), F.lit(None).cast("int")
    return feed, pos


def classify(files: DataFrame, rules: DataFrame, path_col: str = "rel_path") -> DataFrame:
    """Add ``feed`` and ``position`` of the lowest-position matching rule (nulls when none).

    A bounded rule table becomes one CASE expression (no join at all).  A
    larger one is joined on the number of path segments, which a '*' cannot
    change, and the lowest matching position is kept per file.
    """
    rows = bounded_rows(rules.select("feed", "position", "pattern"), MAX_INLINE_RULES)
    if rows is not None:
        feed, pos = feed_of(F.col(path_col), [r.asDict() for r in rows])
        return files.withColumn("feed", feed).withColumn("position", pos.cast("int"))
    def segs(c):
        return F.size(F.split(c, "/"))

    rooted = F.when(F.col("pattern").startswith("/"), F.col("pattern")).otherwise(F.concat(F.lit("/"), F.col("pattern")))
    r = rules.select("feed", "position", segs(rooted).alias("_segs"), glob_regex(F.col("pattern")).alias("_re"))
    tagged = files.withColumn("_fid", F.monotonically_increasing_id()).withColumn("_segs", segs(F.col(path_col)))
    hits = tagged.select("_fid", "_segs", path_col).join(r, "_segs").filter(F.expr(f"{path_col} rlike _re"))
    best = hits.groupBy("_fid").agg(F.min(F.struct("position", "feed")).alias("_b"))
    return tagged.join(best, "_fid", "left").select(
        *files.columns, F.col("_b.feed").alias("feed"), F.col("_b.position").cast("int").alias("position")
    )


def feed_classify(spark: SparkSession, tables: str) -> DataFrame:
    files = listing(spark, tables).select(*KEYS)
    return classify(files, load_table(spark, tables, "feed_rules")).select("rel_path", "load_date", "feed", "position")


def late_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    m = listing(spark, tables)
    made = F.to_date("modified")
    return m.filter(made < F.col("load_date")).select(
        "rel_path", "load_date", "modified", F.datediff("load_date", made).cast("int").alias("days_late")
    )


def load_stamp_parse(spark: SparkSession, tables: str) -> DataFrame:
    days = load_table(spark, tables, "drop_files").select("load_date").distinct()
    return days.select("load_date", load_stamp(F.col("load_date")).alias("stamp"))


def skip_ingested(spark: SparkSession, tables: str) -> DataFrame:
    """With overwrite off, only a path's first delivery is ingested."""
    m = listing(spark, tables)
    first = m.groupBy("rel_path").agg(F.min(F.struct("load_date", "bytes")).alias("f"))
    return first.select("rel_path", F.col("f.load_date").alias("load_date"), F.col("f.bytes").alias("length"))


def duplicate_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Files whose exact bytes arrived more than once (any path or day)."""
    drop = load_table(spark, tables, "drop_files")
    files = distinct_files(
        drop.filter(F.octet_length("content") > 0).select("rel_path", "load_date", F.md5("content").alias("md5"))
    )
    groups = files.groupBy("md5").agg(F.count(F.lit(1)).alias("copies"), F.min("load_date").alias("first_load_date"))
    groups = groups.filter(F.col("copies") >= 2)
    return files.join(groups, "md5").select("rel_path", "load_date", "md5", "copies", "first_load_date")


def raw_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered file once per day with its bytes, folder and name."""
    from dropload.sources.drop import distinct_payloads, read_deliveries

    files = distinct_payloads(read_deliveries(spark, f"{tables.rstrip('/')}/drop_files.parquet"))
    return files.select(
        "load_date", "rel_path", folder(F.col("rel_path")).alias("folder"), file_name(F.col("rel_path")).alias("file_name"),
        F.octet_length("content").cast("bigint").alias("length"), F.md5("content").alias("md5"), "content",
    )


def raw_landing_archive(spark: SparkSession, tables: str) -> DataFrame:
    return raw_payloads(spark, tables).drop("content")


def run_raw_landing_archive(spark: SparkSession, tables: str, target: str) -> None:
    """Keep each day's raw files as a payload table partitioned by load_date."""
    from dropload.sinks.writers import write_snapshot

    write_snapshot(raw_payloads(spark, tables), target, delivery_days(spark, tables), rebalance=False)


def feed_daily_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Files and bytes per load day and feed, zero rows included, flagging missing feeds."""
    rules = load_table(spark, tables, "feed_rules")
    rows = bounded_rows(rules.select("feed"), MAX_INLINE_RULES)
    files = classify(listing(spark, tables), rules).filter(F.col("feed").isNotNull())
    got = files.groupBy("load_date", "feed").agg(
        F.countDistinct("rel_path").alias("files"), F.sum("bytes").alias("bytes")
    )
    days = load_table(spark, tables, "drop_files").select("load_date").distinct()
    if rows is not None:
        grid = days.select("load_date", F.explode(F.array(*[F.lit(r["feed"]) for r in rows])).alias("feed"))
    else:
        # Many feeds: spread the calendar (bounded by the number of load days) over them instead.
        day_rows = bounded_rows(days, MAX_INLINE_RULES * 100)
        if day_rows is None:
            raise ValueError("too many load days and feeds for a completeness grid")
        grid = rules.select(F.explode(F.array(*[F.lit(r["load_date"]) for r in day_rows])).alias("load_date"), "feed")
    out = grid.join(got, ["load_date", "feed"], "left")
    files_n = F.coalesce(F.col("files"), F.lit(0)).cast("bigint")
    return out.select(
        "load_date", "feed", files_n.alias("files"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"), (files_n == 0).alias("missing"),
    )


# Reference SQL (DuckDB) over the drop_files, dbf_routes and feed_rules tables.
FILE_MANIFEST_SQL = """
SELECT rel_path, load_date,
  CASE WHEN strpos(rel_path, '/') > 0 THEN regexp_extract(rel_path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
  regexp_extract(rel_path, '[^/]*$') AS file_name,
  substr(regexp_extract(rel_path, '[^/]*$'), 1, 4) AS prefix,
  CASE WHEN strpos(regexp_extract(rel_path, '[^/]*$'), '.') > 0
       THEN lower(regexp_extract(regexp_extract(rel_path, '[^/]*$'), '[^.]*$')) ELSE '' END AS extension,
  length AS listed_length, octet_length(content)::BIGINT AS bytes, modified
FROM (SELECT DISTINCT ON (rel_path, load_date) * FROM drop_files)
"""

EXTENSION_FILTER_SQL = """
SELECT rel_path, load_date,
  CASE WHEN lower(rel_path) LIKE '%.dbf' THEN '.dbf' ELSE '.xlsx' END AS ext
FROM (SELECT DISTINCT rel_path, load_date FROM drop_files)
WHERE lower(regexp_extract(rel_path, '[^/]*$')) LIKE '%.dbf'
   OR lower(regexp_extract(rel_path, '[^/]*$')) LIKE '%.xlsx'
"""

DBF_PREFIX_ROUTE_SQL = """
SELECT f.rel_path, f.load_date, f.prefix, r.dataset, r.dataset IS NOT NULL AS routed
FROM (SELECT DISTINCT rel_path, load_date, substr(regexp_extract(rel_path, '[^/]*$'), 1, 4) AS prefix
      FROM drop_files WHERE lower(regexp_extract(rel_path, '[^/]*$')) LIKE '%.dbf') f
LEFT JOIN dbf_routes r ON r.prefix = f.prefix
"""

LATE_DELIVERIES_SQL = """
SELECT rel_path, load_date, modified, CAST(load_date - CAST(modified AS DATE) AS INTEGER) AS days_late
FROM (SELECT DISTINCT ON (rel_path, load_date) rel_path, load_date, modified FROM drop_files)
WHERE CAST(modified AS DATE) < load_date
"""

LOAD_STAMP_PARSE_SQL = """
SELECT load_date, 'carga_' || strftime(load_date, '%d_%m_%Y') AS stamp
FROM (SELECT DISTINCT load_date FROM drop_files)
"""

SKIP_INGESTED_SQL = """
SELECT rel_path, load_date, length FROM (
  SELECT rel_path, load_date, octet_length(content)::BIGINT AS length,
         row_number() OVER (PARTITION BY rel_path ORDER BY load_date) AS rn
  FROM drop_files) WHERE rn = 1
"""

DUPLICATE_DELIVERIES_SQL = """
WITH f AS (SELECT DISTINCT rel_path, load_date, md5(content) AS md5 FROM drop_files WHERE octet_length(content) > 0),
g AS (SELECT md5, count(*) AS copies, min(load_date) AS first_load_date FROM f GROUP BY md5 HAVING count(*) >= 2)
SELECT f.rel_path, f.load_date, f.md5, g.copies, g.first_load_date FROM f JOIN g USING (md5)
"""

RAW_LANDING_ARCHIVE_SQL = """
SELECT load_date, rel_path,
  CASE WHEN strpos(rel_path, '/') > 0 THEN regexp_extract(rel_path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
  regexp_extract(rel_path, '[^/]*$') AS file_name,
  octet_length(content)::BIGINT AS length, md5(content) AS md5
FROM (SELECT DISTINCT ON (rel_path, load_date) * FROM drop_files)
"""

# Feed patterns as regular expressions: '*' matches within one path segment.
FEED_REGEX_SQL = """
(SELECT feed, position,
   '^' || replace(regexp_replace(CASE WHEN starts_with(pattern, '/') THEN pattern ELSE '/' || pattern END,
                                 '([.^$+?()\\[\\]{}|\\\\])', '\\\\\\1', 'g'), '*', '[^/]*') || '$' AS re
 FROM feed_rules)
"""

FEED_CLASSIFY_SQL = f"""
WITH f AS (SELECT DISTINCT rel_path, load_date FROM drop_files),
m AS (SELECT f.rel_path, f.load_date, r.feed, r.position,
             row_number() OVER (PARTITION BY f.rel_path, f.load_date ORDER BY r.position) AS rn
      FROM f JOIN {FEED_REGEX_SQL} r ON regexp_full_match(f.rel_path, r.re))
SELECT f.rel_path, f.load_date, m.feed, m.position
FROM f LEFT JOIN m ON m.rel_path = f.rel_path AND m.load_date = f.load_date AND m.rn = 1
"""

FEED_DAILY_COMPLETENESS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (rel_path, load_date) rel_path, load_date, octet_length(content) AS bytes FROM drop_files),
m AS (SELECT f.rel_path, f.load_date, f.bytes, r.feed,
             row_number() OVER (PARTITION BY f.rel_path, f.load_date ORDER BY r.position) AS rn
      FROM f JOIN {FEED_REGEX_SQL} r ON regexp_full_match(f.rel_path, r.re)),
c AS (SELECT load_date, feed, count(DISTINCT rel_path) AS files, sum(bytes) AS bytes FROM m WHERE rn = 1 GROUP BY 1, 2),
d AS (SELECT DISTINCT load_date FROM drop_files)
SELECT d.load_date, r.feed, coalesce(c.files, 0)::BIGINT AS files, coalesce(c.bytes, 0)::BIGINT AS bytes,
       coalesce(c.files, 0) = 0 AS missing
FROM d CROSS JOIN feed_rules r LEFT JOIN c ON c.load_date = d.load_date AND c.feed = r.feed
"""


def delivery_integrity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered file classified as ok, empty, short or unreadable."""
    from dropload.sources.drop import deliveries
    from dropload.sources.integrity import integrity

    return integrity(deliveries(spark, f"{tables.rstrip('/')}/drop_files.parquet")).select(
        "rel_path", "load_date", "bytes", "status"
    )


def run_delivery_quarantine(spark: SparkSession, tables: str, quarantine: str) -> DataFrame:
    """Move files whose status is not ok, with their bytes, to a quarantine table by load_date."""
    from dropload.sinks.writers import read_snapshot, write_snapshot
    from dropload.sources.drop import deliveries
    from dropload.sources.integrity import integrity

    files = deliveries(spark, f"{tables.rstrip('/')}/drop_files.parquet")
    bad = integrity(files, keep_bad=True).filter(F.col("status") != "ok")
    write_snapshot(bad.select(*KEYS, "status", "length", "content"), quarantine, delivery_days(spark, tables), rebalance=False)
    return read_snapshot(spark, quarantine).drop("content")


def matching_feeds(files: DataFrame, rules: DataFrame) -> DataFrame:
    """``files`` once for every rule whose pattern matches its rel_path, with the rule's ``feed`` and ``position``.

    A rule is looked up under the folder that its pattern names before the first
    '*', and a file asks for all the folders above it, so a file only meets
    rules of its own branch of the folder tree, however many rules there are.
    """
    pattern = F.when(F.col("pattern").startswith("/"), F.col("pattern")).otherwise(F.concat(F.lit("/"), F.col("pattern")))
    branch = folder(F.substring_index(pattern, "*", 1))
    keyed = rules.select("feed", F.col("position").cast("int").alias("position"), branch.alias("_branch"), glob_regex(F.col("pattern")).alias("_regex"))
    steps = F.split("rel_path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    met = files.withColumn("_branch", F.explode(above)).join(maybe_broadcast(keyed), "_branch")
    return met.filter(F.expr("rel_path rlike _regex")).drop("_branch", "_regex")


def list_feeds(spark: SparkSession, root: str, rules: DataFrame) -> DataFrame:
    """The files of a drop area that each feed would fetch, by load day.

    ``root`` holds one folder for each load day, named like ``2026-10-05``; other
    folders and files in it are ignored.  A file that matches two feeds is
    listed under both.  Returns load_date, feed, rel_path (below the day's
    folder), position and bytes.
    """
    day = F.regexp_extract("rel_path", r"^/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    files = list_folder(spark, root).select(
        F.try_to_date(day, "yyyy-MM-dd").alias("load_date"), F.expr("substring(rel_path, 12)").alias("rel_path"), "bytes")
    return matching_feeds(files.filter(F.col("load_date").isNotNull()), rules).select("load_date", "feed", "rel_path", "position", "bytes")

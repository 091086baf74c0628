"""What snapshots tell about publishers: how well they fill their columns, and how long venues stay listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recinto.operators.conform import CANONICAL_COLUMNS, SPECS, conform_records, union_sources
from recinto.plans.history import KEY, VENUES_UPSERT_SQL, observations, parsed_files
from recinto.plans.sql_parts import VENUE_ROWS_SQL
from recinto.sources.tables import KINDS, read_records, read_table


def snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per parsed file and canonical column, and how their share changed since the feed's previous file.

    All columns of a file are counted in one aggregate over its records; the
    comparison with the previous file works on those counts only.
    """
    parts = []
    for kind in KINDS:
        held = [c for c in CANONICAL_COLUMNS if c not in SPECS[kind].absent]
        missing = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("n_missing")) for c in held]
        counts = conform_records(read_records(spark, tables_dir, kind), SPECS[kind]).groupBy("kind", "file_id")
        counts = counts.agg(F.count(F.lit(1)).alias("n_records"), F.array(*missing).alias("columns"))
        parts.append(counts.select("kind", "file_id", "n_records", F.inline("columns")))
    landed = read_table(spark, tables_dir, "landed_files").select("kind", "file_id", "feed_id", "fetch_day")
    share = F.col("n_missing") / F.col("n_records")
    in_time = Window.partitionBy("feed_id", "column_name").orderBy("fetch_day", "file_id")
    return union_sources(parts).join(landed, ["kind", "file_id"]).select(
        "file_id", "column_name", "n_records", "n_missing", (share - F.lag(share).over(in_time)).alias("change")
    )


SNAPSHOT_COMPLETENESS_SQL = f"""WITH v AS ({VENUE_ROWS_SQL}),
c AS ({" UNION ALL ".join(
    f"SELECT kind, file_id, '{c}' AS column_name, count(*) AS n_records, count(*) - count({c}) AS n_missing FROM v"
    + (" WHERE kind <> 'cines'" if c in SPECS["cines"].absent else "") + " GROUP BY kind, file_id"
    for c in CANONICAL_COLUMNS
)})
SELECT file_id, column_name, n_records, n_missing,
  n_missing / n_records - lag(n_missing / n_records) OVER (PARTITION BY feed_id, column_name ORDER BY fetch_day, file_id) AS change
FROM c JOIN landed_files l USING (kind, file_id)"""


def listing_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimated share of newly listed venues of each kind that stay listed longer than a number of days.

    This is the product-limit estimate: a venue that is still listed counts
    among those at risk up to its present age and never as ended. Venues of a feed's first
    snapshot are left out, since nobody knows how long they had been listed. A venue
    that vanished and came back counts from its first to its last appearance.
    """
    files = parsed_files(spark, tables_dir)
    feeds = files.groupBy("feed_id").agg(
        F.min("kind").alias("kind"), F.min("fetch_day").alias("first_day"), F.max("fetch_day").alias("last_day")
    )
    venues = observations(spark, tables_dir, files).groupBy(*KEY).agg(
        F.min("fetch_day").alias("first_seen"), F.max("fetch_day").alias("last_seen")
    )
    ages = venues.join(feeds, "feed_id").where(F.col("first_seen") > F.col("first_day"))
    by_age = ages.groupBy("kind", F.datediff("last_seen", "first_seen").alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("last_seen") < F.col("last_day")).alias("ended")
    )
    # A window holds one row for each age in days, however many venues there are.
    age = Window.partitionBy("kind").orderBy("days")
    at_least = F.sum("n").over(Window.partitionBy("kind").orderBy(F.desc("days")))
    at_risk = by_age.select("kind", "days", at_least.alias("at_risk"), "ended")
    return at_risk.withColumn("still_listed", F.product(1 - F.col("ended") / F.col("at_risk")).over(age))


LISTING_SURVIVAL_SQL = f"""WITH f AS (SELECT l.feed_id, min(l.kind) AS kind, min(l.fetch_day) AS first_day FROM landed_files l
  WHERE (l.kind, l.file_id) IN (SELECT (kind, file_id) FROM ({VENUE_ROWS_SQL}) r) GROUP BY l.feed_id),
v AS (SELECT f.kind, u.last_seen - u.first_seen AS days, u.active FROM ({VENUES_UPSERT_SQL}) u JOIN f USING (feed_id)
  WHERE u.first_seen <> f.first_day),
a AS (SELECT d.kind, d.days, (SELECT count(*) FROM v WHERE v.kind = d.kind AND v.days >= d.days) AS at_risk,
    (SELECT count(*) FROM v WHERE v.kind = d.kind AND v.days = d.days AND NOT v.active) AS ended
  FROM (SELECT DISTINCT kind, days FROM v) d)
SELECT kind, CAST(days AS INTEGER) AS days, at_risk, ended,
  list_reduce(list(1 - ended / at_risk) OVER (PARTITION BY kind ORDER BY days), lambda x, y: x * y) AS still_listed
FROM a"""

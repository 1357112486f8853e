"""Courier registry queries: change feed between snapshots, replay, versioned history,
point-in-time enrichment of gold orders, and late corrections of silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.jobs.tables import read
from batchlens.operators.changes import apply_keyed_changes, keyed_changes, merge_snapshot, scd2_versions

ATTRIBUTES = ["home_city", "vehicle_type", "age", "rating", "status"]


def _snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list]:
    snaps = read(spark, tables_dir, "courier_snapshots")
    dates = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    return snaps, dates


def _snapshot(snaps: DataFrame, day) -> DataFrame:
    return snaps.where(F.col("snapshot_date") == F.lit(day)).select("courier_id", *ATTRIBUTES).dropDuplicates()


def courier_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, deletes and update pre- and post-images between the first and last snapshot."""
    snaps, dates = _snapshots(spark, tables_dir)
    return keyed_changes(_snapshot(snaps, dates[0]), _snapshot(snaps, dates[-1]), "courier_id", ATTRIBUTES)


def apply_courier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first snapshot with the change feed replayed on it: equals the last snapshot."""
    snaps, dates = _snapshots(spark, tables_dir)
    old = _snapshot(snaps, dates[0])
    changes = keyed_changes(old, _snapshot(snaps, dates[-1]), "courier_id", ATTRIBUTES)
    return apply_keyed_changes(old, changes, "courier_id", ATTRIBUTES)


def courier_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned courier dimension with validity dates and a current flag, built by merging
    each snapshot in date order into a dimension table; the whole merge is then run again
    to show that a rerun with the same snapshots changes nothing."""
    from batchlens.session import materialize, scratch_path
    from batchlens.sources.tables import overwrite_table

    snaps, dates = _snapshots(spark, tables_dir)
    path = scratch_path(spark, "courier_dimension")
    schema = snaps.select("courier_id", *ATTRIBUTES).schema
    empty = spark.createDataFrame([], schema).select(
        "courier_id",
        F.lit(None).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(None).cast("boolean").alias("is_current"),
        *ATTRIBUTES,
    )
    overwrite_table(empty, path)
    for _ in range(2):
        for day in dates:
            merged = merge_snapshot(spark.read.parquet(path), _snapshot(snaps, day), day, "courier_id", ATTRIBUTES)
            overwrite_table(materialize(merged), path)
    return spark.read.parquet(path)


def courier_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same dimension computed in one pass over all snapshots (no table)."""
    snaps, dates = _snapshots(spark, tables_dir)
    return scd2_versions(snaps, "courier_id", "snapshot_date", ATTRIBUTES, dates)


def courier_asof_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold order with its courier's registry attributes from the snapshot taken at
    the end of the order's quarter (NULL when the courier is not in it)."""
    from batchlens.jobs.tables import landing_batches
    from batchlens.operators.enrich import snapshot_enrich
    from batchlens.plans import layers
    from batchlens.sources.landing import period_bounds

    batches = landing_batches(spark, tables_dir)
    gold = layers.gold(layers.silver(batches))
    periods = spark.createDataFrame([(p,) for p in batches.periods], "period string")
    quarter_ends = periods.select(
        layers.quarter_label(F.col("period")).alias("quarter"), period_bounds(F.col("period"))[1].alias("as_of")
    )
    snaps = read(spark, tables_dir, "courier_snapshots")
    enriched = snapshot_enrich(
        gold,
        quarter_ends,
        snaps,
        period="quarter",
        entity="delivery_person_id",
        snapshot_key="courier_id",
        snapshot_date="snapshot_date",
        attributes=["home_city", "vehicle_type", "status"],
        never_match=["unknown"],
    )
    return enriched.select("quarter", "id", "delivery_person_id", "home_city", "vehicle_type", "status")


# Reference SQL (DuckDB) stating what each query returns; the tests compare with it.

_SNAPSHOT_SIDES_SQL = """sides AS (SELECT min(snapshot_date) AS d_old, max(snapshot_date) AS d_new FROM courier_snapshots),
o AS (SELECT DISTINCT courier_id, home_city, vehicle_type, age, rating, status FROM courier_snapshots
      WHERE snapshot_date = (SELECT d_old FROM sides)),
n AS (SELECT DISTINCT courier_id, home_city, vehicle_type, age, rating, status FROM courier_snapshots
      WHERE snapshot_date = (SELECT d_new FROM sides)),
j AS (
  SELECT coalesce(o.courier_id, n.courier_id) AS courier_id, o.courier_id IS NOT NULL AS in_old,
         n.courier_id IS NOT NULL AS in_new,
         o.home_city AS o_home_city, o.vehicle_type AS o_vehicle_type, o.age AS o_age, o.rating AS o_rating,
         o.status AS o_status, n.home_city AS n_home_city, n.vehicle_type AS n_vehicle_type, n.age AS n_age,
         n.rating AS n_rating, n.status AS n_status,
         (o.home_city IS DISTINCT FROM n.home_city OR o.vehicle_type IS DISTINCT FROM n.vehicle_type
          OR o.age IS DISTINCT FROM n.age OR o.rating IS DISTINCT FROM n.rating
          OR o.status IS DISTINCT FROM n.status) AS differs
  FROM o FULL OUTER JOIN n ON o.courier_id = n.courier_id
), feed AS (
  SELECT courier_id, 'insert' AS change_type, n_home_city AS home_city, n_vehicle_type AS vehicle_type, n_age AS age,
         n_rating AS rating, n_status AS status FROM j WHERE in_new AND NOT in_old
  UNION ALL SELECT courier_id, 'delete', o_home_city, o_vehicle_type, o_age, o_rating, o_status
  FROM j WHERE in_old AND NOT in_new
  UNION ALL SELECT courier_id, 'update_preimage', o_home_city, o_vehicle_type, o_age, o_rating, o_status
  FROM j WHERE in_old AND in_new AND differs
  UNION ALL SELECT courier_id, 'update_postimage', n_home_city, n_vehicle_type, n_age, n_rating, n_status
  FROM j WHERE in_old AND in_new AND differs
)"""

COURIER_CHANGE_FEED_SQL = f"WITH {_SNAPSHOT_SIDES_SQL}\nSELECT * FROM feed"

APPLY_COURIER_CHANGES_SQL = f"""WITH {_SNAPSHOT_SIDES_SQL}
SELECT courier_id, home_city, vehicle_type, age, rating, status FROM o
WHERE courier_id NOT IN (SELECT courier_id FROM feed WHERE change_type IN ('delete', 'update_postimage', 'insert'))
UNION ALL
SELECT courier_id, home_city, vehicle_type, age, rating, status FROM feed
WHERE change_type IN ('update_postimage', 'insert')"""

COURIER_HISTORY_SCD2_SQL = """WITH rows AS (
  SELECT DISTINCT courier_id, snapshot_date, home_city, vehicle_type, age, rating, status FROM courier_snapshots
), dates AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS i,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM courier_snapshots)
), staged AS (
  SELECT r.*, d.i, d.next_date,
    lag(d.i) OVER w AS prev_i,
    (lag(r.home_city) OVER w IS DISTINCT FROM r.home_city OR lag(r.vehicle_type) OVER w IS DISTINCT FROM r.vehicle_type
     OR lag(r.age) OVER w IS DISTINCT FROM r.age OR lag(r.rating) OVER w IS DISTINCT FROM r.rating
     OR lag(r.status) OVER w IS DISTINCT FROM r.status) AS differs
  FROM rows r JOIN dates d ON d.snapshot_date = r.snapshot_date
  WINDOW w AS (PARTITION BY r.courier_id ORDER BY r.snapshot_date)
), versioned AS (
  SELECT *, sum(CASE WHEN prev_i IS NULL OR prev_i <> i - 1 OR differs THEN 1 ELSE 0 END)
            OVER (PARTITION BY courier_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS version
  FROM staged
)
SELECT v.courier_id, v.valid_from, d.snapshot_date AS valid_to, d.snapshot_date IS NULL AS is_current,
       v.home_city, v.vehicle_type, v.age, v.rating, v.status
FROM (
  SELECT courier_id, min(snapshot_date) AS valid_from, max(i) AS last_i,
         any_value(home_city) AS home_city, any_value(vehicle_type) AS vehicle_type, any_value(age) AS age,
         any_value(rating) AS rating, any_value(status) AS status
  FROM versioned GROUP BY courier_id, version
) v LEFT JOIN dates d ON d.i = v.last_i + 1"""

"""Queries that follow orders through late files, corrections, courier events and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.jobs.gold import SILVER_SQL_CTES, gold_rows
from batchlens.jobs.tables import BRONZE_SQL_CTES, landing_batches, read
from batchlens.plans import arrivals, reconciliation
from batchlens.streaming.status_events import first_arrivals


def quarter_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quarter's orders and mean rating as they stood after every day a file arrived."""
    listing = read(spark, tables_dir, "landing_files")
    return arrivals.quarter_restatements(landing_batches(spark, tables_dir), listing)


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last version of every order, with all late corrections applied."""
    listing, corrections = (read(spark, tables_dir, name) for name in ("landing_files", "delivery_corrections"))
    return arrivals.current_orders(landing_batches(spark, tables_dir), listing, corrections)


def courier_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most orders each courier had open at one moment of each day."""
    return reconciliation.courier_peak_load(first_arrivals(read(spark, tables_dir, "status_events")))


def order_event_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the gold rows and the courier app's events say about every order on either side."""
    events = first_arrivals(read(spark, tables_dir, "status_events"))
    return reconciliation.reconcile_orders(gold_rows(spark, tables_dir, impute=False)[0], events)


def distance_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far orders travel per vehicle type, and the minutes that each kilometre adds."""
    return reconciliation.distance_effect(gold_rows(spark, tables_dir, impute=False)[0])


# Reference SQL (DuckDB) over the same tables.

QUARTER_RESTATEMENTS_SQL = f"""WITH {BRONZE_SQL_CTES}, days AS (
  SELECT period, CAST(modified_at AS DATE) AS arrival_day FROM data_files GROUP BY ALL
), known AS (
  SELECT DISTINCT d.arrival_day, b.* EXCLUDE (source_file)
  FROM days d JOIN data_files f ON f.period = d.period AND CAST(f.modified_at AS DATE) <= d.arrival_day
  JOIN bronze b ON b.source_file = f.path
), rated AS (
  SELECT period, arrival_day, CASE WHEN abs(x) < 99999999.995 THEN CAST(x AS DECIMAL(10,2)) END AS rating
  FROM (SELECT *, TRY_CAST(trim(delivery_person_ratings, ' ') AS DECIMAL(38,10)) AS x FROM known)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period, arrival_day ORDER BY rating NULLS LAST) AS rn,
         count(rating) OVER (PARTITION BY period, arrival_day) AS n FROM rated
), fills AS (
  SELECT period, arrival_day, coalesce(max(rating) FILTER (WHERE rn = (n + 1) // 2 AND n > 0), 4.5) AS fill
  FROM ranked GROUP BY ALL
)
SELECT period, arrival_day,
       (SELECT count(*) FROM data_files f WHERE f.period = r.period AND CAST(f.modified_at AS DATE) <= r.arrival_day) AS files,
       count(*) AS orders, avg(CAST(coalesce(rating, fill) AS DOUBLE)) AS average_rating
FROM rated r JOIN fills USING (period, arrival_day) GROUP BY ALL"""

FIRST_EVENTS_SQL_CTE = """firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn FROM status_events)
  WHERE rn = 1
)"""

COURIER_PEAK_LOAD_SQL = f"""WITH {FIRST_EVENTS_SQL_CTE}, spans AS (
  SELECT courier_id, order_id, min(event_time) FILTER (WHERE status = 'assigned') AS a,
         min(event_time) FILTER (WHERE status IN ('delivered', 'cancelled')) AS z
  FROM firsts WHERE courier_id IS NOT NULL GROUP BY ALL
), valid AS (SELECT * FROM spans WHERE z > a), moments AS (
  SELECT courier_id, CAST(a AS DATE) AS day, a AS moment FROM valid
  UNION
  SELECT courier_id, CAST(d AS DATE), d FROM (
    SELECT courier_id, z, unnest(generate_series(CAST(CAST(a AS DATE) AS TIMESTAMP), z, INTERVAL 1 DAY)) AS d, a FROM valid)
  WHERE d > a AND d < z
), loads AS (
  SELECT m.courier_id, m.day, m.moment, count(*) AS open
  FROM moments m JOIN valid v ON v.courier_id = m.courier_id AND v.a <= m.moment AND v.z > m.moment GROUP BY ALL
)
SELECT courier_id, day, max(open) AS peak_orders, min(moment) FILTER (WHERE open = top) AS peak_at
FROM (SELECT *, max(open) OVER (PARTITION BY courier_id, day) AS top FROM loads) GROUP BY ALL"""

ORDER_EVENT_RECONCILIATION_SQL = f"""WITH {SILVER_SQL_CTES}, {FIRST_EVENTS_SQL_CTE}, said AS (
  SELECT lower(trim(order_id, ' ')) AS order_id, lower(trim(courier_id, ' ')) AS courier_id, status, event_time FROM firsts
), ids AS (
  SELECT id AS order_id FROM gold UNION SELECT order_id FROM said
), g AS (
  SELECT id AS order_id, count(*) AS gold_rows, avg(minutes) AS reported_minutes,
         count(*) FILTER (WHERE delivery_person_id <> 'unknown' AND EXISTS (
           SELECT 1 FROM said s WHERE s.order_id = t.id AND s.courier_id = t.delivery_person_id)) AS same_courier_rows
  FROM timed t GROUP BY id
), e AS (
  SELECT order_id, count(*) AS events,
         last(status ORDER BY event_time, list_position(['assigned', 'picked_up', 'cancelled', 'delivered'], status)) AS final_status,
         epoch(min(event_time) FILTER (WHERE status = 'delivered') - min(event_time) FILTER (WHERE status = 'picked_up')) / 60
           AS measured_minutes
  FROM said GROUP BY order_id
)
SELECT order_id, coalesce(gold_rows, 0) AS gold_rows, coalesce(events, 0) AS events, final_status,
       coalesce(same_courier_rows, 0) AS same_courier_rows, reported_minutes, measured_minutes
FROM ids LEFT JOIN g USING (order_id) LEFT JOIN e USING (order_id) WHERE order_id <> 'unknown'"""

DISTANCE_EFFECT_SQL = f"""WITH {SILVER_SQL_CTES}, placed AS (
  SELECT type_of_vehicle, minutes, radians(CASE WHEN sign(a) * sign(c) < 0 THEN -a ELSE a END) AS a,
         radians(b) AS b, radians(c) AS c, radians(d) AS d
  FROM (SELECT *, CAST(restaurant_latitude AS DOUBLE) AS a, CAST(restaurant_longitude AS DOUBLE) AS b,
               CAST(delivery_location_latitude AS DOUBLE) AS c, CAST(delivery_location_longitude AS DOUBLE) AS d FROM timed)
  WHERE minutes IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL AND NOT (a = 0 AND b = 0)
), km AS (
  SELECT *, 2 * 6371 * asin(sqrt(pow(sin((c - a) / 2), 2) + cos(a) * cos(c) * pow(sin((d - b) / 2), 2))) AS km FROM placed
)
SELECT type_of_vehicle, count(*) AS orders, avg(km) AS avg_km, avg(minutes) AS avg_minutes, regr_slope(minutes, km) AS minutes_per_km
FROM km GROUP BY type_of_vehicle"""

CURRENT_ORDERS_SQL = f"""WITH {SILVER_SQL_CTES}, arrived AS (
  SELECT lower(trim(b.id, ' ')) AS id, max(f.modified_at) AS arrived_at
  FROM bronze b JOIN data_files f ON f.path = b.source_file GROUP BY 1
), gone AS (SELECT lower(trim(delivery_id, ' ')) AS id FROM delivery_corrections WHERE lower(trim(op, ' ')) = 'delete')
SELECT id, count(*) AS versions, any_value(arrived_at) AS arrived_at
FROM silver JOIN arrived USING (id) WHERE id <> 'unknown' AND id NOT IN (SELECT id FROM gone) GROUP BY id"""

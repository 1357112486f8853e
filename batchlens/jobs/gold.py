"""Queries over the gold table: the two cleaned periods stacked with their quarter label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.jobs.tables import BRONZE_SQL_CTES, RAW_COLUMNS, landing_batches
from batchlens.plans import layers, summaries


def gold_rows(spark: SparkSession, tables_dir: str, impute: bool = True) -> tuple[DataFrame, list[str]]:
    """Gold rows and the quarter labels of the periods, in period order.

    Without ``impute``, missing ages and ratings stay NULL and nothing runs ahead of the summary.
    """
    batches = landing_batches(spark, tables_dir)
    labels = [layers.quarter_of(p) for p in batches.periods]
    return layers.gold(layers.silver(batches, impute=impute)), labels


def gold_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of both periods labelled with their quarter and stacked by column name,
    written as the gold table under a fresh folder of the checkpoint root and read back."""
    from batchlens.session import scratch_path
    from batchlens.sources.tables import overwrite_table

    gold = gold_rows(spark, tables_dir)[0]
    path = scratch_path(spark, "gold")
    overwrite_table(gold, path)
    return spark.read.parquet(path).select(*gold.columns)


def orders_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.orders_by_period(gold_rows(spark, tables_dir, impute=False)[0])


def rating_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.rating_by_period(gold_rows(spark, tables_dir)[0])


def orders_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.orders_by_city(gold_rows(spark, tables_dir, impute=False)[0])


def orders_by_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.orders_by_traffic(gold_rows(spark, tables_dir, impute=False)[0])


def orders_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.orders_by_vehicle(gold_rows(spark, tables_dir, impute=False)[0])


def city_period_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold, labels = gold_rows(spark, tables_dir, impute=False)
    return summaries.city_period_pivot(gold, labels)


def orders_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.orders_by_type(gold_rows(spark, tables_dir, impute=False)[0])


def weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.weather_impact(gold_rows(spark, tables_dir)[0])


def delivery_time_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.delivery_time_by_city(gold_rows(spark, tables_dir, impute=False)[0])


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.rating_distribution(gold_rows(spark, tables_dir)[0])


def city_period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold, labels = gold_rows(spark, tables_dir, impute=False)
    return summaries.city_period_change(gold, labels[0], labels[1])


def top_couriers_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_couriers(gold_rows(spark, tables_dir, impute=False)[0])


def courier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.courier_performance(gold_rows(spark, tables_dir)[0])


def festival_delivery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold, labels = gold_rows(spark, tables_dir, impute=False)
    return summaries.festival_delivery_time(gold, labels[0])


def traffic_weather_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.traffic_weather_time(gold_rows(spark, tables_dir, impute=False)[0])


def pickup_delay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.pickup_delay_minutes(gold_rows(spark, tables_dir, impute=False)[0])


def order_type_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.order_type_share_by_city(gold_rows(spark, tables_dir, impute=False)[0])


def approx_time_taken_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.minutes_quantiles(gold_rows(spark, tables_dir, impute=False)[0])


def approx_courier_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.heavy_hitters(gold_rows(spark, tables_dir, impute=False)[0])


def delivery_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery minutes of second-quarter orders predicted by a model fitted on the first quarter."""
    from batchlens.plans.model import fit_and_predict
    from batchlens.session import scratch_path

    gold, labels = gold_rows(spark, tables_dir)
    _, scored = fit_and_predict(gold, labels[0], labels[1], scratch_path(spark, "delivery_time_model"))
    return scored.select("id", "predicted_minutes")


# Reference SQL (DuckDB) stating what each query returns; the tests compare with it.
# SILVER_SQL_CTES rebuilds the silver rows from the bronze lines step by step.

_TOKEN_LIST = "('none', 'null', 'nan', '')"
_INT_TEXT = "'[+-]?[0-9]+'"
_DECIMAL_TEXT = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _silver_value(column: str) -> str:
    if column == "id" or column == "delivery_person_id":
        return f"coalesce({column}, 'unknown')"
    if column == "delivery_person_age":
        return f"CASE WHEN regexp_full_match({column}, {_INT_TEXT}) THEN TRY_CAST({column} AS INTEGER) END"
    if column == "delivery_person_ratings":
        return f"CASE WHEN regexp_full_match({column}, {_DECIMAL_TEXT}) THEN TRY_CAST({column} AS DECIMAL(10,2)) END"
    return column


def _filled(column: str) -> str:
    if column == "delivery_person_age":
        return "coalesce(c.delivery_person_age, f.age_fill)"
    if column == "delivery_person_ratings":
        return "coalesce(c.delivery_person_ratings, f.rating_fill)"
    if column in ("city", "road_traffic_density"):
        return f"lower(coalesce(c.{column}, 'Unknown'))"
    if column == "festival":
        return "lower(CASE WHEN f.has_festival THEN coalesce(c.festival, 'No') ELSE c.festival END)"
    if column == "time_orderd":
        return "lower(coalesce(c.time_orderd, 'Unknown'))"
    return f"lower(c.{column})"


def _lower_median(column: str) -> str:
    return f"""SELECT period, {column} AS m FROM (
    SELECT period, {column}, row_number() OVER (PARTITION BY period ORDER BY {column}) AS rn,
           count(*) OVER (PARTITION BY period) AS n
    FROM cast_rows WHERE {column} IS NOT NULL) WHERE rn = (n + 1) // 2"""


SILVER_SQL_CTES = f"""{BRONZE_SQL_CTES}, dedup AS (
  SELECT DISTINCT period, {", ".join(RAW_COLUMNS)} FROM bronze
), trimmed AS (
  SELECT period, {", ".join(f"trim(CAST({c} AS VARCHAR), ' ') AS {c}" for c in RAW_COLUMNS)} FROM dedup
), nulled AS (
  SELECT period, {", ".join(f"CASE WHEN lower({c}) IN {_TOKEN_LIST} THEN NULL ELSE {c} END AS {c}" for c in RAW_COLUMNS)}
  FROM trimmed
), cast_rows AS (
  SELECT period, {", ".join(f"{_silver_value(c)} AS {c}" for c in RAW_COLUMNS)} FROM nulled
), age_median AS ({_lower_median("delivery_person_age")}
), rating_median AS ({_lower_median("delivery_person_ratings")}
), fills AS (
  SELECT p.period, coalesce(a.m, 30) AS age_fill, coalesce(r.m, CAST(4.5 AS DECIMAL(10,2))) AS rating_fill,
         EXISTS (SELECT 1 FROM header_cols h WHERE h.period = p.period AND h.column_name = 'festival') AS has_festival
  FROM (SELECT DISTINCT period FROM data_files) p
  LEFT JOIN age_median a ON a.period = p.period LEFT JOIN rating_median r ON r.period = p.period
), silver AS (
  SELECT {", ".join(f"{_filled(c)} AS {c}" for c in RAW_COLUMNS)}, c.period
  FROM cast_rows c JOIN fills f ON f.period = c.period
), gold AS (
  SELECT {", ".join(RAW_COLUMNS)}, 'Q' || right(period, 1) AS quarter FROM silver
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(lower(trim(time_taken, ' ')), '\\(min\\) *[0-9]+ *')
                 THEN CAST(regexp_extract(lower(trim(time_taken, ' ')), '\\(min\\) *([0-9]+)', 1) AS INTEGER) END AS minutes
  FROM gold
)"""

ORDERS_BY_PERIOD_SQL = f"WITH {SILVER_SQL_CTES}\nSELECT quarter, count(*) AS count FROM gold GROUP BY quarter"
ORDERS_BY_CITY_SQL = f"WITH {SILVER_SQL_CTES}\nSELECT quarter, city, count(*) AS count FROM gold GROUP BY quarter, city"
ORDERS_BY_TRAFFIC_SQL = (
    f"WITH {SILVER_SQL_CTES}\nSELECT quarter, road_traffic_density, count(*) AS count FROM gold GROUP BY ALL"
)
ORDERS_BY_VEHICLE_SQL = f"WITH {SILVER_SQL_CTES}\nSELECT quarter, type_of_vehicle, count(*) AS count FROM gold GROUP BY ALL"
ORDERS_BY_TYPE_SQL = (
    f"WITH {SILVER_SQL_CTES}\nSELECT quarter, type_of_order, count(*) AS count FROM gold GROUP BY ALL"
    "\nORDER BY quarter ASC NULLS FIRST, type_of_order ASC NULLS FIRST"
)
RATING_BY_PERIOD_SQL = f"""WITH {SILVER_SQL_CTES}
SELECT quarter, round(CAST(sum(delivery_person_ratings) AS DOUBLE) / count(delivery_person_ratings), 6) AS average_rating
FROM gold GROUP BY quarter"""
WEATHER_IMPACT_SQL = f"""WITH {SILVER_SQL_CTES}
SELECT quarter, weatherconditions, count(*) AS order_count,
       round(CAST(round(CAST(sum(delivery_person_ratings) AS DECIMAL(38,2)) / count(delivery_person_ratings), 6)
                  AS DECIMAL(14,6)), 2) AS avg_rating
FROM gold GROUP BY ALL ORDER BY quarter ASC NULLS FIRST, weatherconditions ASC NULLS FIRST"""
CITY_PERIOD_PIVOT_SQL = f"""WITH {SILVER_SQL_CTES}
SELECT city, nullif(count(*) FILTER (WHERE quarter = 'Q1'), 0) AS Q1, nullif(count(*) FILTER (WHERE quarter = 'Q2'), 0) AS Q2
FROM gold GROUP BY city"""
CITY_PERIOD_CHANGE_SQL = f"""WITH {SILVER_SQL_CTES}, c AS (
  SELECT city, count(*) FILTER (WHERE quarter = 'Q1') AS q1_orders, count(*) FILTER (WHERE quarter = 'Q2') AS q2_orders
  FROM gold GROUP BY city
)
SELECT city, q1_orders, q2_orders, q2_orders - q1_orders AS change,
       CASE WHEN q1_orders = 0 THEN NULL ELSE (q2_orders - q1_orders) * 100.0 / q1_orders END AS pct_change FROM c"""
DELIVERY_TIME_BY_CITY_SQL = f"""WITH {SILVER_SQL_CTES}
SELECT city, count(*) AS orders, count(minutes) AS timed_orders, avg(minutes) AS avg_minutes FROM timed GROUP BY city"""
FESTIVAL_DELIVERY_TIME_SQL = f"""WITH {SILVER_SQL_CTES}
SELECT festival, count(*) AS orders, count(minutes) AS timed_orders, avg(minutes) AS avg_minutes
FROM timed WHERE quarter = 'Q1' GROUP BY festival"""
TRAFFIC_WEATHER_TIME_SQL = f"""WITH {SILVER_SQL_CTES}
SELECT road_traffic_density, weatherconditions, count(*) AS orders, count(minutes) AS timed_orders,
       avg(minutes) AS avg_minutes FROM timed GROUP BY ALL"""
RATING_DISTRIBUTION_SQL = f"""WITH {SILVER_SQL_CTES}
SELECT quarter, CAST(floor(delivery_person_ratings / 0.5) * 0.5 AS DOUBLE) AS bucket, count(*) AS count
FROM gold GROUP BY ALL"""
TOP_COURIERS_BY_ORDERS_SQL = f"""WITH {SILVER_SQL_CTES}, c AS (
  SELECT quarter, delivery_person_id, count(*) AS orders FROM gold WHERE delivery_person_id <> 'unknown' GROUP BY ALL
)
SELECT quarter, CAST(rank AS INTEGER) AS rank, delivery_person_id, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY quarter ORDER BY orders DESC, delivery_person_id ASC) AS rank FROM c
) WHERE rank <= 10"""
COURIER_PERFORMANCE_SQL = f"""WITH {SILVER_SQL_CTES}
SELECT quarter, delivery_person_id, count(*) AS orders, avg(CAST(delivery_person_ratings AS DOUBLE)) AS avg_rating,
       avg(minutes) AS avg_minutes FROM timed GROUP BY ALL"""
ORDER_TYPE_SHARE_BY_CITY_SQL = f"""WITH {SILVER_SQL_CTES}, c AS (
  SELECT quarter, city, type_of_order, count(*) AS orders FROM gold GROUP BY ALL
)
SELECT quarter, city, type_of_order, orders, orders * 100.0 / sum(orders) OVER (PARTITION BY quarter, city) AS share_pct
FROM c"""
PICKUP_DELAY_MINUTES_SQL = f"""WITH {SILVER_SQL_CTES}, clock AS (
  SELECT quarter, id,
    CASE WHEN regexp_full_match(trim(time_orderd, ' '), '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]')
           THEN CAST(split_part(trim(time_orderd, ' '), ':', 1) AS INTEGER) * 3600
                + CAST(split_part(trim(time_orderd, ' '), ':', 2) AS INTEGER) * 60
         WHEN regexp_full_match(trim(time_orderd, ' '), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
           THEN CAST(split_part(trim(time_orderd, ' '), ':', 1) AS INTEGER) * 3600
                + CAST(split_part(trim(time_orderd, ' '), ':', 2) AS INTEGER) * 60
                + CAST(split_part(trim(time_orderd, ' '), ':', 3) AS INTEGER) END AS o,
    CASE WHEN regexp_full_match(trim(time_order_picked, ' '), '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]')
           THEN CAST(split_part(trim(time_order_picked, ' '), ':', 1) AS INTEGER) * 3600
                + CAST(split_part(trim(time_order_picked, ' '), ':', 2) AS INTEGER) * 60
         WHEN regexp_full_match(trim(time_order_picked, ' '), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
           THEN CAST(split_part(trim(time_order_picked, ' '), ':', 1) AS INTEGER) * 3600
                + CAST(split_part(trim(time_order_picked, ' '), ':', 2) AS INTEGER) * 60
                + CAST(split_part(trim(time_order_picked, ' '), ':', 3) AS INTEGER) END AS p
  FROM gold
)
SELECT quarter, id, CASE WHEN p - o < 0 THEN (p - o) / 60.0 + 1440 ELSE (p - o) / 60.0 END AS pickup_minutes
FROM clock WHERE o IS NOT NULL AND p IS NOT NULL"""

SILVER_NULL_AUDIT_SQL = f"""WITH {SILVER_SQL_CTES}, cells AS (
  SELECT s.period, u.column_name, u.v FROM silver s CROSS JOIN LATERAL (VALUES {
    ", ".join(f"('{c}', CAST(s.{c} AS VARCHAR))" for c in RAW_COLUMNS)
  }) AS u(column_name, v)
  JOIN header_cols h ON h.period = s.period AND h.column_name = u.column_name
)
SELECT period, column_name, count(*) FILTER (WHERE v IS NULL OR v = '') AS null_count FROM cells GROUP BY ALL"""

COURIER_ASOF_ENRICH_SQL = f"""WITH {SILVER_SQL_CTES}, quarter_ends AS (
  SELECT DISTINCT 'Q' || right(period, 1) AS quarter,
    last_day(make_date(CAST(left(period, 4) AS INTEGER), CAST(right(period, 1) AS INTEGER) * 3, 1)) AS as_of
  FROM data_files
), snaps AS (
  SELECT DISTINCT lower(courier_id) AS k, snapshot_date, home_city, vehicle_type, status FROM courier_snapshots
)
SELECT g.quarter, g.id, g.delivery_person_id, s.home_city, s.vehicle_type, s.status
FROM gold g JOIN quarter_ends q ON q.quarter = g.quarter
LEFT JOIN snaps s ON s.k = lower(g.delivery_person_id) AND s.snapshot_date = q.as_of
  AND lower(g.delivery_person_id) <> 'unknown'"""

"""Stored tables: fixed schemas, scans that prune columns, and empty fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide import session

#: Fixed schemas of the raw tables, as the topics and exports deliver them.
SCHEMAS: dict[str, str] = {
    "game_scores": "user_id string, team_id string, team_name string, score int, "
                   "event_time_millis bigint, event_type string, kafka_partition int, "
                   "kafka_offset bigint, kafka_timestamp timestamp_ntz",
    "supplier_bids": "order_id string, bid_time string, price double, item string, supplier string, "
                     "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp_ntz",
    "shop_changes": "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp_ntz, "
                    "key string, value string",
    "catalog_products": "product_id bigint, name string, brand string, category string, department string, "
                        "retail_price double, cost double, sku string, distribution_center_id bigint, "
                        "description string",
    "shop_users": "user_id bigint, first_name string, last_name string, email string, age int, gender string, "
                  "street_address string, postal_code string, city string, state string, country string, "
                  "latitude double, longitude double, traffic_source string, created_at string, updated_at string",
    "shop_orders": "order_id string, user_id bigint, status string, num_of_item int, created_at string, "
                   "updated_at string",
    "shop_order_items": "item_id string, order_id string, user_id bigint, product_id bigint, status string, "
                        "sale_price double, created_at string, updated_at string",
    "air_readings": "location_id string, measured_at timestamp_ntz, pm2_5 double",
    "weather_hourly": "location_id string, forecast_for timestamp_ntz, issued_at timestamp_ntz, lead_days int, "
                      "temperature_2m double, precipitation double, wind_speed_10m double, "
                      "wind_direction_10m double",
    "pm25_predictions": "location_id string, as_of date, day date, lead_days int, pm2_5 double, "
                        "model_version string",
    "rec_feedback": "key string, value string, kafka_partition int, kafka_offset bigint, "
                    "kafka_timestamp timestamp_ntz",
    "rec_history_lines": "line_number bigint, line string",
}


def schema_of(name: str) -> T.StructType:
    """The fixed schema of a raw table."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Location of a stored table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one stored table; selecting columns up front keeps the scan narrow.

    Stored times are zone-less UTC, and the jobs' hours and days are UTC
    hours and days, so the session time zone is pinned to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def scan_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Scan a stored Parquet table; a table that does not exist yet gives zero rows."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if session.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)

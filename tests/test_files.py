"""CSV tables round-trip with quoted fields; keyed messages keep nulls."""

from __future__ import annotations

import json

from eventide.sources import files


def test_csv_round_trip_with_quotes(spark, tmp_path):
    # made-up product rows with commas, quotes and a missing description
    rows = [(1, 'Mug, "large"', "Kitchen", 12.5, None), (2, "Lamp", "Home", 30.0, "Warm, soft light")]
    schema = "product_id int, name string, category string, price double, description string"
    df = spark.createDataFrame(rows, schema)
    path = f"file://{tmp_path}/products"
    files.write_csv_table(df, path)
    back = sorted(tuple(r) for r in files.read_csv_table(spark, path, schema).collect())
    assert back == sorted(rows)


def test_keyed_messages_and_parquet_topic(spark, tmp_path):
    df = spark.createDataFrame([("o1", 10.0, None)], "order_id string, price double, supplier string")
    msgs = files.keyed_messages(df, "order_id", ["order_id", "price", "supplier"])
    r = msgs.first()
    assert r.key == "o1" and json.loads(r.value) == {"order_id": "o1", "price": 10.0, "supplier": None}
    path = f"file://{tmp_path}/topic"
    files.write_topic(msgs, "orders", path=path)
    assert spark.read.parquet(path).where("topic = 'orders'").count() == 1

"""JSON message decoding rules and the encode/decode round trip."""

from __future__ import annotations

import json

from cardwatch.sources.messages import decode_json, encode_json


def decode(spark, values):
    rows = [(0, i, v.encode("utf-8")) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    return {r.offset: r for r in decode_json(df).collect()}


def test_field_types_are_enforced(spark):
    # Made-up bus records for the test, including deliberately broken ones.
    out = decode(spark, [
        '{"TransactionID": 5, "card1": 4241469.0, "TransactionAmt": 12.5, "ProductCD": "W"}',
        '{"TransactionID": 6, "card1": 12.5, "TransactionAmt": "12.50", "ProductCD": 7}',
        '{"TransactionID": 7.0, "addr1": true, "isFraud": 1, "extra": 3}',
        '{"TransactionID": 8',
        '{"TransactionID": null, "card1": 1}',
        '{"transactionid": 9}',
        '[1, 2]',
        '{"TransactionID": 10} trailing',
        '{"TransactionID": 11.5}',
    ])
    assert (out[0].is_corrupt, out[0].card1, out[0].TransactionAmt, out[0].ProductCD) == \
        (False, 4241469, 12.5, "W")
    assert (out[1].card1, out[1].TransactionAmt, out[1].ProductCD) == (None, None, None)
    assert (out[2].TransactionID, out[2].addr1, out[2].isFraud) == (7, None, 1)
    for bad in (3, 4, 5, 6, 7, 8):
        assert out[bad].is_corrupt and out[bad].TransactionID is None


def test_encode_writes_explicit_nulls_and_round_trips(spark):
    df = spark.createDataFrame([(1, float("nan"), None, "x y")],
                               "TransactionID long, TransactionAmt double, card1 long, P_emaildomain string")
    msg = encode_json(df).first()
    assert msg.key is None
    obj = json.loads(msg.value)
    assert obj == {"TransactionID": 1, "TransactionAmt": None, "card1": None, "P_emaildomain": "x y"}


def test_landing_rows_round_trip_through_messages(spark, small_dir):
    import os

    from pyspark.sql import functions as F

    from cardwatch.schemas import LANDING_SCHEMA
    landing = spark.read.schema(LANDING_SCHEMA).parquet(os.path.join(small_dir, "txn_landing.parquet"))
    encoded = encode_json(landing)
    decoded = encoded.select(F.from_json("value", LANDING_SCHEMA).alias("r")).select("r.*")
    expected = landing.withColumn("TransactionAmt", F.when(~F.isnan("TransactionAmt"),
                                                           F.col("TransactionAmt")))
    assert encoded.count() == landing.count()
    assert decoded.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded).count() == 0
    sample = json.loads(encoded.first().value)
    assert set(sample) == set(landing.columns) and sample["landed_at"].endswith("Z")

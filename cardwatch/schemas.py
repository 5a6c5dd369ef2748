"""Declared schemas of the input feeds (never inferred in production reads)."""

from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

# The fifteen columns of the raw transaction feed, in stored order.
LANDING_SCHEMA = StructType([
    StructField("TransactionID", LongType()),
    StructField("TransactionDT", LongType()),
    StructField("TransactionAmt", DoubleType()),
    StructField("ProductCD", StringType()),
    StructField("card1", LongType()),
    StructField("card4", StringType()),
    StructField("card6", StringType()),
    StructField("addr1", LongType()),
    StructField("addr2", LongType()),
    StructField("dist1", DoubleType()),
    StructField("P_emaildomain", StringType()),
    StructField("R_emaildomain", StringType()),
    StructField("merchant_category", StringType()),
    StructField("isFraud", IntegerType()),
    StructField("landed_at", TimestampType()),
])

LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

# Transaction fields carried by a message-bus record, with their column types.
MESSAGE_FIELDS = [
    ("TransactionID", "bigint"),
    ("TransactionDT", "bigint"),
    ("TransactionAmt", "double"),
    ("ProductCD", "string"),
    ("card1", "bigint"),
    ("addr1", "bigint"),
    ("P_emaildomain", "string"),
    ("merchant_category", "string"),
    ("isFraud", "int"),
]

MESSAGE_SCHEMA = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("topic", StringType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

SCORE_REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("TransactionID", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("latency_ms", DoubleType()),
    StructField("status", IntegerType()),
    StructField("endpoint_version", StringType()),
    StructField("client", StringType()),
])

CASE_DOC_SCHEMA = StructType([
    StructField("doc_id", StringType()),
    StructField("doc_name", StringType()),
    StructField("doc_kind", StringType()),
    StructField("version", IntegerType()),
    StructField("updated_at", TimestampType()),
    StructField("txn_ref", LongType()),
    StructField("body", StringType()),
    StructField("is_deleted", BooleanType()),
])

# The five model inputs, in vector order; key and label are never inputs.
MODEL_INPUTS = ["card1", "TransactionAmt", "avg_amt", "stddev_amt", "component_size"]

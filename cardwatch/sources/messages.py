"""JSON message encoding and decoding for the transaction message bus.

Decoding uses Spark's variant type: each value is parsed once, and every
field is taken only when its JSON type fits the column (an integer column
accepts integer-valued numbers such as ``4241469.0``; a string column only
JSON strings; the amount any JSON number). A value that is not one complete
JSON object, or whose TransactionID is missing or not an integer, is marked
corrupt and keeps only its bus position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.schemas import MESSAGE_FIELDS

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def encode_json(df: DataFrame) -> DataFrame:
    """One JSON object per row with every column present (missing values as null).

    NaN amounts are written as null; timestamps as ISO-8601 text in UTC.
    The message has no key.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false",
                                        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return df.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def _typed_field(v: Column, name: str, sql_type: str) -> Column:
    """A field of a parsed object, or null when its JSON type does not fit the column."""
    path = F.lit(f"$.{name}")
    kind = F.call_function("schema_of_variant", F.call_function("variant_get", v, path))
    numeric = kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    if sql_type in ("bigint", "int"):
        as_double = F.call_function("try_variant_get", v, path, F.lit("double"))
        as_decimal = F.call_function("try_variant_get", v, path, F.lit("decimal(38,9)"))
        integral = kind.isin(*_INTEGER_TYPES) | (
            numeric & (as_double == F.floor(as_double)) & (as_decimal == F.floor(as_decimal)))
        return F.when(integral, F.call_function("try_variant_get", v, path, F.lit(sql_type)))
    if sql_type == "double":
        return F.when(numeric, F.call_function("try_variant_get", v, path, F.lit("double")))
    return F.when(kind == "STRING", F.call_function("try_variant_get", v, path, F.lit("string")))


def decode_json(messages: DataFrame, value_col: str = "value",
                keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode message values into transaction columns plus an ``is_corrupt`` flag."""
    text = F.col(value_col).cast("string")
    parsed = messages.withColumn("_text", text).withColumn(
        "_v", F.call_function("try_parse_json", F.col("_text")))
    v = F.col("_v")
    is_object = F.call_function("schema_of_variant", v).startswith("OBJECT")
    # The parser stops after the first complete value. Text behind it breaks
    # either the array or the object that the value is wrapped in here.
    whole = (F.call_function("try_parse_json", F.concat(F.lit("["), F.col("_text"), F.lit("]"))).isNotNull()
             & F.call_function("try_parse_json", F.concat(F.lit('{"v":'), F.col("_text"), F.lit("}"))).isNotNull())
    cols = {name: _typed_field(v, name, sql_type) for name, sql_type in MESSAGE_FIELDS}
    ok = F.coalesce(is_object & whole & cols["TransactionID"].isNotNull(), F.lit(False))
    out = [F.col(k) for k in keep] + [(~ok).alias("is_corrupt")]
    out += [F.when(ok, c).cast(t).alias(name) for (name, t), c in
            zip(MESSAGE_FIELDS, cols.values())]
    return parsed.select(*out)

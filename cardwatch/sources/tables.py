"""Reading input tables and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.schemas import LANDING_SCHEMA
from cardwatch.session import data_path


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None, limit: int | None = None) -> DataFrame:
    """Batch scan of one Parquet table of a data folder, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(data_path(data_dir, name))
    return df.limit(limit) if limit is not None else df


def read_landing(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw transaction files read with the declared fifteen-column schema.

    Types are declared, never inferred, so a file whose columns do not match
    fails loudly instead of silently changing the table's schema.
    """
    reader = spark.read.schema(LANDING_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").csv(path)
    return reader.format(fmt).load(path)


# How a CSV export writes a missing value, so that an empty text stays one.
CSV_NULL = "\\N"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV with a header; types come from ``schema`` or, when absent, inference."""
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False).option("nullValue", CSV_NULL).option("emptyValue", ""))
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table's rows and schema at ``path`` (never the path being read)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; multi-line text is quoted so it reads back intact."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("quoteAll", True).option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False).option("nullValue", CSV_NULL).option("emptyValue", "").csv(path))


def landing_columns_unchanged(df: DataFrame) -> DataFrame:
    """Keep exactly the fifteen landing columns in stored order."""
    return df.select(*[F.col(f.name) for f in LANDING_SCHEMA.fields])

"""Declared schemas and readers for the raw sales tables.

Amounts and dates arrive as text and are read as text: parsing happens later,
in the cleaning operators, so that a malformed value drops one row instead of
failing the scan. Declaring the schema also skips schema inference, which on a
large folder of files would otherwise cost a pass over their footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("RowID", T.LongType()),
        T.StructField("OrderID", T.StringType()),
        T.StructField("OrderDate", T.StringType()),
        T.StructField("ShipDate", T.StringType()),
        T.StructField("ShipMode", T.StringType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Segment", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("ProductID", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("SubCategory", T.StringType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Sales", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Discount", T.DoubleType()),
        T.StructField("Profit", T.DoubleType()),
        T.StructField("YearMonth", T.StringType()),
        T.StructField("LoadedAt", T.TimestampNTZType()),
    ]
)

STORE_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("EntryID", T.LongType()),
        T.StructField("StoreCode", T.StringType()),
        T.StructField("DocRef", T.StringType()),
        T.StructField("PostedOn", T.StringType()),
        T.StructField("Cat", T.StringType()),
        T.StructField("Units", T.StringType()),
        T.StructField("Memo", T.StringType()),
    ]
)

SCORING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("RequestID", T.LongType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Period", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("lag_1", T.DoubleType()),
        T.StructField("lag_2", T.DoubleType()),
        T.StructField("roll_3", T.DoubleType()),
        T.StructField("roll_6", T.DoubleType()),
        T.StructField("Channel", T.StringType()),
        T.StructField("SubmittedAt", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "store_ledger": STORE_LEDGER_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when it has one.

    ``fmt`` is 'parquet' (``<name>.parquet``) or 'csv' (``<name>.csv``, a file or a
    folder of part files with a header; missing-value tokens become NULL).
    """
    if fmt == "csv":
        from monthcast.sources.csvio import read_raw_csv

        schema = SCHEMAS.get(name)
        if schema is None:
            raise ValueError(f"no declared schema for {name}; read it with read_csv")
        return read_raw_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", schema)
    if fmt != "parquet":
        raise ValueError("fmt must be 'parquet' or 'csv'")
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def store_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_ledger")


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")

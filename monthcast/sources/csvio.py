"""CSV scans and sinks for the workflow's text exchange files.

Feature tables, holdout rows and predictions are exchanged as CSV with a header
row, as the scoring side expects. Spark writes a folder of part files; readers
take the folder. Values are written in full precision, and reading back with
the same schema returns the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that spreadsheet and pandas exports use for a missing value.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


# Never in a file: an unquoted empty field reads as NULL, and a quoted one stays empty text.
NULL_MARK = "\x00"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV with a header (doubled quotes escape quotes); an existing path is an error."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder or file with a header.

    With a schema, values are parsed as declared. Without one every column is read
    as text, so that no value is silently re-typed; callers parse what they need.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_MARK)
        .option("multiLine", True)
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", False).csv(path)


def missing_tokens_to_null(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Text columns with missing-value tokens ('NA', 'N/A', 'NULL', ...) turned into NULL."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(
        *[
            (F.when(F.col(c).isin(list(tokens)), F.lit(None).cast("string")).otherwise(F.col(c)) if c in text else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A raw export in CSV: declared schema (amounts and dates as text), missing tokens as NULL."""
    return missing_tokens_to_null(read_csv(spark, path, schema).select(*[F.col(f.name) for f in schema.fields]))

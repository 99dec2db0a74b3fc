"""Headered CSV extracts in and out.

Reading binds columns by header name, never by position, and parses every
value from text (amounts straight to ``decimal(36,18)``, never through binary
floating point).  Writing renders amounts with exactly 18 decimals and
timestamps as UTC with microseconds and offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxx"

# Fixed columns of each stage file.
STAGE_COLUMNS = {
    "users": ["user_id"],
    "deposits": ["id", "event_timestamp", "user_id", "amount", "currency", "tx_status"],
    "withdrawals": [
        "id",
        "event_timestamp",
        "user_id",
        "amount",
        "interface",
        "currency",
        "tx_status",
    ],
    "events": ["id", "event_timestamp", "user_id", "event_name"],
}
STAGE_SOURCES = {
    "users": "accounts",
    "deposits": "deposits",
    "withdrawals": "withdrawals",
    "events": "account_events",
}
DEPOSIT_FILE = T.StructType(
    [f for f in schemas.DEPOSITS.fields if f.name != "extract_date"]
)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Files of a folder, together where their header lines are equal."""
    lines = spark.read.text(path).select(
        "value",
        F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return [row.files for row in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()]


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType = DEPOSIT_FILE) -> DataFrame:
    """Read headered CSV into ``schema`` by column name, whatever the order.

    Each file of a folder is read by its own header.  Unknown columns are ignored;
    missing ones, empty fields and values that do not convert become null.
    """
    parts = []
    for files in _files_by_header(spark, path):
        text = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(files)
        parts.append(
            text.select(
                *[
                    (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in text.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                    for f in schema.fields
                ]
            )
        )
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def formatted(df: DataFrame) -> DataFrame:
    """Render every column as text in the extract file format."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast(T.DecimalType(38, 18)).cast("string")
        elif isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, TIMESTAMP_FORMAT)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_formatted_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headered CSV: 18-decimal amounts, UTC microsecond times.

    Nulls are empty fields; there is no index column.  Every part file starts
    with the header line, and a table without rows gives one file with nothing
    else.  Values with a comma, quote or line break are quoted; in these, quotes
    and backslashes get a backslash before them, as Spark's reader expects.  Lines are written as text, since a CSV writer trims
    values and leaves out rows whose only field is empty.
    """
    fields = []
    for name in df.columns:
        value = F.coalesce(F.col(f"`{name}`"), F.lit(""))
        escaped = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
        quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
        fields.append(F.when(value.rlike('[,"\\n\\r]'), quoted).otherwise(value))
    line = F.concat_ws(",", *fields)
    # ids start at a multiple of 2^33 in every partition, and each makes one file
    first = F.monotonically_increasing_id() % F.lit(2**33) == 0
    header = ",".join(df.columns)
    if df.isEmpty():
        lines = df.sparkSession.range(1, numPartitions=1).select(F.lit(header).alias("value"))
    else:
        headed = F.concat(F.lit(header + "\n"), line)
        lines = formatted(df).select(F.when(first, headed).otherwise(line).alias("value"))
    lines.write.mode("overwrite").text(path)


def data_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Lines of written CSV text without the header lines."""
    return spark.read.text(path).where(F.col("value") != F.lit(header)).select(
        F.col("value").alias("line")
    )


def stage_extract(extracts: dict[str, DataFrame], stage: str, day: str) -> DataFrame:
    """One stage file's rows: that day's rows of its extract, fixed columns."""
    source = extracts[STAGE_SOURCES[stage]]
    return source.where(F.col("extract_date") == F.to_date(F.lit(day))).select(
        *STAGE_COLUMNS[stage]
    )

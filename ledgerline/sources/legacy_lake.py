"""The older CSV spread lake, given as one row per file line.

Files live at ``markets/<book>/bid_ask_spread/<yyyyMMdd>/<HH>/
bid_ask_spread-<book>-<yyyyMMdd>-<HH>-part-<N>.csv``.  The first file of an
hour has no header and later ones do, so a header is recognised by value
(first field ``timestamp`` or ``orderbook_timestamp``) and never by position:
no data line is lost for lack of a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import market as M

PATH_PATTERN = (
    r"^markets/([^/]+)/bid_ask_spread/([0-9]{8})/([0-9]{2})/"
    r"bid_ask_spread-.*-part-([0-9]+)\.csv$"
)
# "<time>","<book>",<bid>,<ask>,<spread>
LINE_PATTERN = r'^"([^"]*)","([^"]*)",([^,]*),([^,]*),([^,]*)$'
HEADER_FIELDS = ("timestamp", "orderbook_timestamp")


def _text() -> Column:
    return F.regexp_replace(F.col("line"), r"\r$", "")


def folder_values(file_path: Column) -> list[Column]:
    return [
        F.regexp_extract(file_path, PATH_PATTERN, 1).alias("book"),
        F.regexp_extract(file_path, PATH_PATTERN, 2).alias("date"),
        F.regexp_extract(file_path, PATH_PATTERN, 3).alias("hour"),
    ]


def is_header(text: Column) -> Column:
    return F.split(text, ",", 2)[0].isin(*HEADER_FIELDS)


def field(i: int) -> Column:
    """The i-th captured field of a data line."""
    return F.regexp_extract(F.col("_text"), LINE_PATTERN, i)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every non-header line.

    Returns ``file_path, line_no, line_time, line_book, bid, ask, spread,
    book, date, hour, reject_reason``; ``reject_reason`` is ``unparsed`` for
    lines that are not five well-formed fields, else null.
    """
    text = _text()
    staged = lines.select(
        "file_path", "line_no", text.alias("_text"), *folder_values(F.col("file_path"))
    ).where(~is_header(F.col("_text")))
    time_text = field(1)
    parsed = staged.select(
        "file_path",
        "line_no",
        "_text",
        "book",
        "date",
        "hour",
        F.when(time_text.rlike(M.LAKE_INSTANT_PATTERN), time_text.try_cast("timestamp")).alias(
            "orderbook_timestamp"
        ),
        F.when(F.col("_text").rlike(LINE_PATTERN), field(2)).alias("line_book"),
        M.number(field(3)).alias("bid"),
        M.number(field(4)).alias("ask"),
        M.number(field(5)).alias("spread"),
    )
    ok = (
        F.col("_text").rlike(LINE_PATTERN)
        & F.col("orderbook_timestamp").isNotNull()
        & F.col("bid").isNotNull()
        & F.col("ask").isNotNull()
        & F.col("spread").isNotNull()
    )
    return parsed.withColumn("reject_reason", F.when(~ok, F.lit("unparsed")))


def _in_folders(
    lines: DataFrame, book: str | None, day: str | None, hour: str | None
) -> DataFrame:
    """Parsed lines, optionally limited to folder values.

    A book filter becomes a path-prefix filter that the Parquet scan can use.
    """
    if book is not None:
        lines = lines.where(F.col("file_path").startswith(f"markets/{book}/bid_ask_spread/"))
    parsed = parse_lines(lines)
    for column, value in (("book", book), ("date", day), ("hour", hour)):
        if value is not None:
            parsed = parsed.where(F.col(column) == F.lit(value))
    return parsed


def read_spread_lake(
    lines: DataFrame,
    book: str | None = None,
    day: str | None = None,
    hour: str | None = None,
) -> DataFrame:
    """Data lines of the CSV lake, optionally limited to folder values."""
    return _in_folders(lines, book, day, hour).where(F.col("reject_reason").isNull()).select(
        "file_path", "line_no", "orderbook_timestamp", "book", "bid", "ask", "spread", "date", "hour"
    )


def unparsed_lines(
    lines: DataFrame,
    book: str | None = None,
    day: str | None = None,
    hour: str | None = None,
) -> DataFrame:
    """Lines that don't parse, with their file, number and reason."""
    return _in_folders(lines, book, day, hour).where(F.col("reject_reason").isNotNull()).select(
        "file_path", "line_no", F.col("_text").alias("line"), "reject_reason"
    )


def lake_part_manifest(lines: DataFrame) -> DataFrame:
    """Per folder: highest part number (as an integer), files, data lines."""
    per_file = lines.groupBy("file_path").agg(
        F.count(F.when(~is_header(_text()), 1)).alias("_data")
    )
    folders = per_file.select(
        *folder_values(F.col("file_path")),
        F.regexp_extract("file_path", PATH_PATTERN, 4).cast("int").alias("_part"),
        "_data",
    )
    return folders.groupBy("book", "date", "hour").agg(
        F.max("_part").alias("max_part"),
        F.count(F.lit(1)).alias("files"),
        F.sum("_data").cast("bigint").alias("data_lines"),
    )

"""CSV file jobs: formatted extract files, the stage zone and star exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.star import STAR_TABLES, read_extracts, star_for
from ledgerline.session import use_utc, work_dir
from ledgerline.sources import csv_files
from ledgerline.sources.tables import read_table

DAY = "2024-05-15"


def write_formatted_csv(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write deposits as formatted CSV; return the written data lines."""
    use_utc(spark)
    target = target or work_dir(spark, "deposits-csv")
    deposits = read_table(spark, source_dir, "deposits").drop("extract_date")
    csv_files.write_formatted_csv(deposits, target)
    return csv_files.data_lines(spark, target, ",".join(deposits.columns))


def stage_raw_extracts(
    spark: SparkSession, source_dir: str, day: str = DAY, stage_dir: str | None = None
) -> DataFrame:
    """Replace the stage zone with one delivery day's four files.

    Returns each stage file's data row count as read back.
    """
    use_utc(spark)
    stage_dir = stage_dir or work_dir(spark, "stage")
    extracts = read_extracts(spark, source_dir)
    out = None
    for stage in csv_files.STAGE_COLUMNS:
        path = os.path.join(stage_dir, f"{stage}.csv")
        csv_files.write_formatted_csv(csv_files.stage_extract(extracts, stage, day), path)
        header = ",".join(csv_files.STAGE_COLUMNS[stage])
        part = csv_files.data_lines(spark, path, header).agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(stage).alias("file"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def export_star_csv(
    spark: SparkSession, source_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the eight star tables as headered CSV, one folder each."""
    star = star_for(spark, source_dir)
    export_dir = export_dir or work_dir(spark, "star-csv")
    out = None
    for name in STAR_TABLES:
        path = os.path.join(export_dir, name)
        table = star.table(name)
        csv_files.write_formatted_csv(table, path)
        header = ",".join(table.columns)
        part = csv_files.data_lines(spark, path, header).agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out

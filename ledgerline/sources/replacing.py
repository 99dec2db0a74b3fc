"""Replacing whole partition folders of a Parquet table, safe to stop at any moment.

The new rows are first stored beside the folders, under ``_replacement``, which
readers of the table skip, and then written over the old folders.  As long as that
second write hasn't ended, ``read_partitions`` takes the stored rows instead of the
folders they replace.  Jobs that write start with ``finish_replacements``, which
ends what a stopped run left.  So such a run neither loses nor repeats a row.  A
table has one writer at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.functions.layout import clustered_for_write

REPLACEMENTS = "_replacement"


def _files(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _files(spark, path)
    return bool(files.exists(target))


def _has_folders(spark: SparkSession, path: str, key: str) -> bool:
    files, target = _files(spark, path)
    return any(s.getPath().getName().startswith(f"{key}=") for s in files.listStatus(target))


def _written(spark: SparkSession, path: str) -> bool:
    return exists(spark, os.path.join(path, "_SUCCESS"))


def unfinished(spark: SparkSession, path: str) -> list[str]:
    """Folders of replacements that are stored but not yet written over the table."""
    files, target = _files(spark, os.path.join(path, REPLACEMENTS))
    if not files.exists(target):
        return []
    folders = [os.path.join(path, REPLACEMENTS, s.getPath().getName()) for s in files.listStatus(target)]
    return [
        f
        for f in sorted(folders)
        if _written(spark, os.path.join(f, "folders")) and not _written(spark, os.path.join(f, "applied"))
    ]


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], listed: Sequence[str] = ()
) -> DataFrame:
    """The table's rows, also while a replacement is half written.

    Spark looks for files from ``path`` down and starts a job for every folder with
    many subfolders.  With ``listed``, the outer partition columns, their
    folders are all searched in a single job.
    """
    reader = spark.read.schema(schema)
    if listed and _has_folders(spark, path, listed[0]):
        rows = reader.option("basePath", path).parquet(os.path.join(path, *[f"{k}=*" for k in listed]))
    else:
        rows = reader.parquet(path)
    for folder in unfinished(spark, path):
        replaced = spark.read.parquet(os.path.join(folder, "folders"))
        new = spark.read.schema(schema).parquet(os.path.join(folder, "rows"))
        rows = rows.join(replaced, list(keys), "left_anti").select(*schema.names).unionByName(new)
    return rows


def finish_replacements(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    within: Sequence[str] = (),
    single_files: bool = False,
) -> None:
    """Write what a stopped replacement has stored over the table."""
    for folder in unfinished(spark, path):
        _apply(spark, folder, path, schema, keys, within, single_files)


def replace_partitions(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    replaced: DataFrame,
    within: Sequence[str] = (),
    single_files: bool = False,
) -> None:
    """Make ``rows`` the whole content of the folders in ``replaced``.

    ``replaced`` has the key values of the folders; one without rows becomes
    empty.  ``within`` orders the rows of a folder.  With ``single_files``, each
    folder gets one file, so that one task writes it.
    """
    spark = rows.sparkSession
    if unfinished(spark, path):
        raise RuntimeError(f"{path} has an unfinished replacement; finish it before reading the table")
    folder = os.path.join(path, REPLACEMENTS, uuid.uuid4().hex)
    rows.write.parquet(os.path.join(folder, "rows"))
    # the replacement counts from here on
    replaced.select(*keys).distinct().write.parquet(os.path.join(folder, "folders"))
    _apply(spark, folder, path, rows.schema, keys, within, single_files)
    files, target = _files(spark, folder)
    files.delete(target, True)


def _apply(
    spark: SparkSession,
    folder: str,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    within: Sequence[str],
    single_files: bool,
) -> None:
    rows = spark.read.schema(schema).parquet(os.path.join(folder, "rows"))
    if single_files:
        placed = rows.repartition(*keys).sortWithinPartitions(*keys, *within)
    else:
        placed = clustered_for_write(rows, keys, within)
    (
        placed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )
    replaced = spark.read.parquet(os.path.join(folder, "folders"))
    # folders that lost all their rows, at most as many as the table has folders
    for empty in replaced.join(rows, list(keys), "left_anti").collect():
        place = os.path.join(path, *[f"{k}={empty[k]}" for k in keys])
        if exists(spark, place):
            spark.createDataFrame([], StructType([f for f in schema if f.name not in keys])).write.mode(
                "overwrite"
            ).parquet(place)
    replaced.limit(0).write.mode("overwrite").parquet(os.path.join(folder, "applied"))

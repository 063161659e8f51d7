"""Stored tables on Parquet: partitioned writes, upserts, replacements and exports.

A stored table is a folder of numbered parts. An upsert adds a part with the whole dates it
touches, and the newest part of a date counts; a replacement adds a part that counts alone.
No part is ever changed or deleted, so readers never see half a table.

The newest manifest in a table's folder lists its parts and the dates that each is about, those
without rows too, so nobody has to search the folders. A part counts once a manifest names it:
work that was cut short is done again beside its remains, and work that is repeated after it
finished changes nothing. Many small parts can be merged into one that takes their place.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattgrid.session import work_dir

log = logging.getLogger(__name__)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, partitioned by the given columns (usually date).

    A partitioned write is rebalanced on its partition columns first, so each
    task writes few folders; adaptive execution splits a large folder's rows
    into files of the advisory size and merges small ones, instead of every
    task writing a small file into every folder.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


class Part(NamedTuple):
    """Folder of a part below its table's, and the folder names of the dates it has rows for and of those it has none for."""

    folder: str
    filled: list[str]
    empty: list[str]


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of everything directly in a folder; nothing if there is no such folder."""
    fs, folder = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def _read_manifest(spark: SparkSession, path: str) -> tuple[int, dict[int, Part]]:
    """Number of the newest manifest of a stored table, and its parts in order; -1 and none for a new table."""
    newest = max((int(n.removesuffix(".json")) for n in _names(spark, f"{path}/_manifests") if n[0].isdigit()), default=-1)
    if newest < 0:
        return newest, {}
    fs, file = _file_system(spark, f"{path}/_manifests/{newest}.json")
    stream = fs.open(file)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return newest, {int(number): Part(*part) for number, part in json.loads(text).items()}


def _write_manifest(spark: SparkSession, path: str, number: int, parts: dict[int, Part]) -> None:
    """Make ``parts`` the table's content. Fails if another job has stored manifest ``number`` meanwhile."""
    fs, draft = _file_system(spark, f"{path}/_manifests/.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(json.dumps(dict(sorted(parts.items()))).encode("utf-8"))
    stream.close()
    _, file = _file_system(spark, f"{path}/_manifests/{number}.json")
    if fs.exists(file) or not fs.rename(draft, file):
        raise RuntimeError(f"another job has changed {path}")


def finished_parts(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of every complete part of a stored table, in the order of their numbers."""
    return {number: f"{path}/{part.folder}" for number, part in _read_manifest(spark, path)[1].items()}


def next_part(spark: SparkSession, path: str) -> int:
    """Number for a new part of a stored table."""
    return max(finished_parts(spark, path), default=-1) + 1


def new_part_path(path: str, number: int) -> str:
    """A new folder for writing part ``number`` of what is stored at ``path``."""
    return f"{path}/part={number}/attempt=a{uuid.uuid4().hex}"


def add_part(spark: SparkSession, path: str, number: int, write: Callable[[str], None], by: str | None = None,
             covers: list | None = None, merged: bool = False) -> None:
    """Let ``write`` fill a new folder and count it as part ``number``, in place of all others if it is ``merged`` from them.

    ``by`` is the column it is partitioned by, and ``covers`` lists values that it is about even if it has no rows there.
    """
    manifest, parts = _read_manifest(spark, path)
    folder = new_part_path(path, number)
    write(folder)
    filled = [n for n in _names(spark, folder) if n.startswith(f"{by}=")] if by else []
    empty = sorted({f"{by}={value}" for value in covers or []} - set(filled))
    _write_manifest(spark, path, manifest + 1, ({} if merged else parts) | {number: Part(folder.removeprefix(f"{path}/"), filled, empty)})


def write_part(df: DataFrame, path: str, number: int, partition_by: list[str] | None = None,
               covers: list | None = None) -> None:
    """Store ``df`` as part ``number``, unless that part is complete already.

    ``covers`` lists the values of the partition column that the part is about; where it has no rows, older ones are gone.
    """
    if number not in finished_parts(df.sparkSession, path):
        add_part(df.sparkSession, path, number, lambda folder: write_table(df, folder, partition_by),
                 partition_by[0] if partition_by else None, covers)


def merge_parts(spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], most: int) -> None:
    """Once a stored table has more than ``most`` parts, store ``merge`` of all their rows as one part in their place.

    It takes the last number, so work that made this part and is repeated still changes nothing.
    """
    parts = finished_parts(spark, path)
    if len(parts) > most:
        rows = merge(read_parts(spark, path, schema))
        add_part(spark, path, max(parts), lambda folder: write_table(rows, folder), merged=True)


def read_parts(spark: SparkSession, path: str, schema: StructType, folders: list[str] | None = None) -> DataFrame:
    """Rows of all complete parts of a stored table, or of the given ``folders`` in it."""
    folders = list(finished_parts(spark, path).values()) if folders is None else folders
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def read_values(spark: SparkSession, path: str, schema: StructType, by: str, values: list) -> DataFrame:
    """Rows of all parts of a stored table with one of ``values`` in ``by``, its partition column; no other folder is opened."""
    wanted = {f"{by}={value}" for value in values}
    parts = _read_manifest(spark, path)[1].values()
    return read_parts(spark, path, schema, [f"{path}/{p.folder}/{name}" for p in parts for name in p.filled if name in wanted])


def read_current(spark: SparkSession, path: str, schema: StructType, by: str | None = None) -> DataFrame:
    """Current rows of a stored table: the newest part, or the newest part of each value of ``by``."""
    parts = list(_read_manifest(spark, path)[1].values())
    if by is None:
        return read_parts(spark, path, schema, [f"{path}/{p.folder}" for p in parts[-1:]])
    newest: dict[str, str | None] = {}
    for part in parts:
        newest |= {name: f"{path}/{part.folder}/{name}" for name in part.filled} | dict.fromkeys(part.empty)
    return read_parts(spark, path, schema, [folder for folder in newest.values() if folder])


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the whole new content of a table and return it as stored."""
    spark = df.sparkSession
    write_part(df, path, next_part(spark, path), partition_by)
    return read_current(spark, path, df.schema)


def upsert_table(updates: DataFrame, path: str, keys: list[str], order_by: Column, by: str | None = None,
                 number: int | None = None) -> DataFrame:
    """Merge ``updates`` into a stored table and return its current rows.

    Of all stored and new rows with the same ``keys`` the greatest by ``order_by`` stays, so
    an older row never replaces a newer one. If the table is partitioned by ``by``, one of
    the keys, only its values in ``updates`` are written again. ``number`` names the part, for
    callers that may repeat an update.
    """
    spark, schema = updates.sparkSession, updates.schema
    number = next_part(spark, path) if number is None else number
    if number not in finished_parts(spark, path):
        stored = read_current(spark, path, schema, by)
        if by and finished_parts(spark, path):
            stored = stored.join(updates.select(by).distinct(), by, "left_semi")
        merged = latest_per_key(stored.unionByName(updates), keys, order_by).select(*schema.names)
        write_part(merged, path, number, [by] if by else None)
        report_changes(stored, read_parts(spark, path, schema, [finished_parts(spark, path)[number]]), path, keys, number)
    return read_current(spark, path, schema, by)


def report_changes(before: DataFrame, after: DataFrame, path: str, keys: list[str], number: int) -> None:
    """Store how many rows part ``number`` added and changed beside the table, and log it."""
    content = F.xxhash64(*[c for c in after.columns if c not in keys])
    both = before.select(*keys, content.alias("old"), F.lit(None).cast("long").alias("new")).union(
        after.select(*keys, F.lit(None).cast("long"), content))
    rows = both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")).where("new is not null")
    counts = rows.agg(F.count_if(F.col("old").isNull()).alias("rows_added"),
                      F.count_if(F.col("old") != F.col("new")).alias("rows_updated"))
    write_part(counts, f"{path}_changes", number)
    found = read_current(after.sparkSession, f"{path}_changes", counts.schema).first()
    log.info("%s: rows added %s, updated %s", path, found["rows_added"], found["rows_updated"])


def latest_per_key(df: DataFrame, keys: list[str], order_by) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (a column or struct)."""
    cols = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_by).alias("_r"))
            .select(*keys, "_r.*"))


def export_csv(df: DataFrame, path: str) -> None:
    """Headed CSV without an index column, as the newest part of ``path``."""
    spark = df.sparkSession
    add_part(spark, path, next_part(spark, path), df.write.option("header", True).csv)


def job_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Folder of a job's stored tables: always the same one under ``out_dir`` if given, so that
    runs build on each other, else a new one under the shared work folder."""
    if out_dir:
        return os.path.join(out_dir.rstrip("/"), name)
    return os.path.join(work_dir(spark), "jobs", name, uuid.uuid4().hex)

"""The raw page store.

Two layouts are supported:

* the snapshot table written by the collector: Parquet partitioned by ``periodico`` and
  ``fecha``, one row per source and day, page text stored as UTF-8 (:func:`write_raw_pages`);
* a folder of page objects, one file per key under ``headlines/raw/`` (:func:`scan_raw_pages`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portada.schemas import RAW_PAGES, RAW_SNAPSHOTS
from portada.sources.partitioned import overwrite_partitions, read_partitions
from portada.sources.paths import store_of

RAW_FOLDER = "headlines/raw"
READ_BYTES = 16 << 20
_LISTED = pa.schema([("raw_key", pa.string()), ("modification_time", pa.timestamp("us", "UTC")),
                     ("length", pa.int64())])
_READ = _LISTED.append(pa.field("content", pa.binary()))


def write_raw_pages(snapshots: DataFrame, path: str) -> None:
    """Store snapshots, replacing exactly the ``(periodico, fecha)`` partitions written.

    ``snapshots`` holds one row per source and day (``collect_front_pages``).  Other partitions
    keep their snapshot, and writing the same snapshots again changes nothing.
    """
    rows = snapshots.select(*[f.name for f in RAW_SNAPSHOTS.fields])
    overwrite_partitions(rows, path, ["periodico", "fecha"], "parquet")


def read_raw_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshot table back with its declared schema (``fecha`` as a date)."""
    return read_partitions(spark.read, path, RAW_SNAPSHOTS, ["periodico", "fecha"], "parquet")


def snapshot_pages(snapshots: DataFrame) -> DataFrame:
    """Stored snapshots as raw pages, the form that extraction and the stream read."""
    html = F.coalesce(F.col("html"), F.lit(""))
    return snapshots.select(
        "raw_key", F.col("fetched_at").alias("modification_time"),
        F.octet_length(html).cast("long").alias("length"), F.encode(html, "UTF-8").alias("content"))


def _listed(found: list[fs.FileInfo], base: str) -> Iterator[pa.RecordBatch]:
    """Files with their size, and folders without one."""
    for start in range(0, len(found), 10_000):
        part = found[start:start + 10_000]
        yield pa.record_batch(
            [[f.path[len(base) + 1:] for f in part], [f.mtime for f in part],
             [f.size if f.type == fs.FileType.File else None for f in part]], schema=_LISTED)


def _list_folders(root: str, recursive: bool):
    """A task that puts what folders hold in their place; files stay as they are."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = store_of(root)
        for batch in batches:
            files = batch.filter(batch.column("length").is_valid())
            if len(files):
                yield files
            for folder in batch.filter(batch.column("length").is_null()).column("raw_key").to_pylist():
                found = store.get_file_info(
                    fs.FileSelector(f"{base}/{folder}", allow_not_found=True, recursive=recursive))
                yield from _listed([f for f in found if not recursive or f.type == fs.FileType.File],
                                   base)
    return listed


def _read_objects(root: str):
    """A task that adds the bytes of listed files, a bounded number of bytes at a time."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = store_of(root)
        rows, held = [], 0
        for row in (r for batch in batches for r in batch.to_pylist()):
            with store.open_input_stream(f"{base}/{row['raw_key']}") as file:
                row["content"] = file.read()
            rows.append(row)
            held += len(row["content"])
            if held >= READ_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=_READ)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_READ)
    return read


def scan_raw_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page object under ``{root}/headlines/raw/``, sub-folders included, read whole.

    Returns the raw page table schema (``raw_key, modification_time, length, content``), so a
    folder of page objects feeds the extraction jobs directly.  ``raw_key`` is the path relative
    to ``root``.  Files of any name are read, also empty ones and those that Spark's own sources
    hide (``_x``, ``.x``).  One task lists the page folder itself; its sub-folders are listed, and all
    files read, by many.  A missing folder gives no rows.
    """
    schema = StructType(RAW_PAGES.fields[:3])
    top = spark.range(1, numPartitions=1).select(
        F.lit(RAW_FOLDER).alias("raw_key"), F.lit(None).cast("timestamp").alias("modification_time"),
        F.lit(None).cast("long").alias("length"))
    listed = (top.mapInArrow(_list_folders(root, False), schema).repartition("raw_key")
              .mapInArrow(_list_folders(root, True), schema))
    return listed.repartition("raw_key").mapInArrow(_read_objects(root), RAW_PAGES)

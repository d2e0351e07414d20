"""Raw report export files to report lines with exact line positions.

Warehouse exports are UTF-16 text (usually little-endian with a byte-order
mark and CRLF line ends) under one folder per feed: ``Demand/``,
``Despatch/`` and ``Stock/``. Every file becomes one row per line with its
zero-based position, blank lines counted, so header, footer and page-break
rules can work by position. Files are read in splits like any text file; no
file is ever gathered into one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockgap.operators.joins import join_lookup

# Feed folder name -> feed.
FEED_FOLDERS = {"Demand": "demand", "Despatch": "despatch", "Stock": "stock"}


def _relative(path_col):
    return F.regexp_extract(path_col, r"([^/]+/[^/]+)$", 1)


def _feed_of(rel):
    folder = F.regexp_extract(rel, r"^([^/]+)/", 1)
    lookup = F.create_map(*[x for k, v in FEED_FOLDERS.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(lookup, folder)


def list_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every export file (file_name, feed), empty files included; contents are not read.

    Scans skip zero-length files, so the listing comes from the file index:
    a list of paths, one per export file.
    """
    root = export_dir.rstrip("/")
    paths = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).inputFiles())
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    rel = _relative(F.col("path"))
    return (listing.select(rel.alias("file_name"), _feed_of(rel).alias("feed"))
            .where(F.col("feed").isNotNull()))


def read_report_files(spark: SparkSession, export_dir: str, encoding: str = "UTF-16LE",
                      line_sep: str = "\r\n", days: list[date] | None = None) -> DataFrame:
    """Report lines (file_name, feed, line_no, text) of every export under ``export_dir``.

    Files are read as text split on the encoded line separator, so a large
    export is read by many tasks. Line numbers come from per-split line
    counts: within a split, lines keep their read order; each split is offset
    by the lines of the file's earlier splits (a running sum over the
    file's splits, a few rows per file). A leading byte-order mark is dropped.
    ``file_name`` is the path relative to ``export_dir``
    (``Demand/demand_20261201.txt``). With ``days``, only files whose names hold one
    of these days are opened.
    """
    root = export_dir.rstrip("/")
    reader = (spark.read.option("encoding", encoding).option("lineSep", line_sep)
              .option("recursiveFileLookup", "true"))
    if days is not None:
        reader = reader.option("pathGlobFilter", "*{" + ",".join(f"{d:%Y%m%d}" for d in days) + "}*")
    raw = (reader.text(root)
           .select(F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.decode(F.col("value").cast("binary"), encoding).alias("_text")))
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = join_lookup(raw, splits.select("_path", "_block", "_first", "_offset"), ["_path", "_block"], "inner")
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first")).cast("int")
    rel = _relative(F.col("_path"))
    text = F.when(line_no == 0, F.regexp_replace(F.col("_text"), "^\ufeff", "")).otherwise(F.col("_text"))
    return (numbered.select(rel.alias("file_name"), _feed_of(rel).alias("feed"), line_no.alias("line_no"),
                            text.alias("text"))
            .where(F.col("feed").isNotNull()))

"""Readers of the text tables and the document fields every operator shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spaces, tabs and line breaks: the bytes that end a word, as a regex class.
BLANK_CLASS = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"


def unused_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def whole_text(text: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def held_out(doc_id: str, divisor: int, remainder: int) -> Column:
    """True for the fold kept out of training; a null id is never held out."""
    return F.coalesce(id_remainder(doc_id, divisor) == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, for fitting a classifier.

    The rows with the smallest id hashes are taken, so the choice is random but
    repeatable; being bounded, the ids can be broadcast to the documents.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

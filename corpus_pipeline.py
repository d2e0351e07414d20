"""From raw documents to packed training sequences.

Five stages run in order, each over all that its predecessor kept and each written
before the next reads it. Given a folder, a run that was stopped goes on after the last
stage that it finished there:

1. quality rules: documents that fail the current policy go;
2. line dedup: lines that many documents share go;
3. near-duplicates: one document of each SimHash group stays;
4. decontamination: documents that hold a benchmark item go;
5. packing: what is left is tokenised and packed.

Defined cases: a null or empty text fails the quality rules; repeated rows are
near-duplicates, of which one stays; a null id is an id like any other; the first four
stages return the columns they are given, whatever their names; an empty table gives an
empty result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.llm import decontamination, line_dedup, packing, quality_rules, simhash_dedup
from stockgap.llm.tables import read_table, unused_name
from stockgap.session import work_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.keep_good_documents(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines they share with many others; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_common_lines(docs, report=unused_name(docs.columns, line_dedup.REPORT))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash_dedup.keep_first_of_groups(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents with their token ids and their place in a sequence."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed_sequences),
]


def _finished(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where each stage finished in a folder was written."""
    try:
        return dict(map(tuple, spark.read.schema("stage string, path string").json(f"{folder}/finished").collect()))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return {}


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a tables folder.

    ``folder`` keeps the stages' results; stages that an earlier run finished there are
    read instead of run again. By default each run has a fresh one.
    """
    folder = folder or work_folder(spark, "corpus")
    finished = _finished(spark, folder)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = finished.get(name)
        if path is None:
            path = f"{folder}/{name.replace(' ', '-')}-{uuid.uuid4().hex[:8]}"
            stage(spark, docs, sf_dir).write.parquet(path)
            # A stage counts as finished once this one-row file exists, so half-written results are never read.
            spark.createDataFrame([(name, path)], "stage string, path string").coalesce(1).write.mode("append").json(f"{folder}/finished")
        docs = spark.read.parquet(path)
    return docs

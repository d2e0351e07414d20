"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every labelled training text adds its n-gram counts to one table of
buckets by languages; the smoothed log-probability matrix (a fixed number of
rows, one column per language) is broadcast, and scoring gathers one matrix row
per n-gram and sums them per text.

Defined cases: a null text, or one without a letter, is ``und`` with score 0;
rows without a label teach nothing; with no labelled row at all every text is
``und``; extra columns are ignored; equal scores go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.llm.counts import summed
from stockgap.llm.tables import held_out, read_table
from stockgap.llm.text_arrays import BASE, LETTER, LOWER, Block, blocks, mix, sum_by_text

BUCKETS = 1 << 16
ORDERS = (1, 2, 3, 4)
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray   # float32, buckets x languages
    log_prior: np.ndarray  # float64, languages


def _characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a block's texts, A-Z in lower case, and where each text's begin."""
    begins = (block.data & 0xC0) != 0x80
    places = np.concatenate([[0], np.cumsum(begins)])
    text = LOWER[block.data].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64), places[block.offsets]


def _grams(codes: np.ndarray, offsets: np.ndarray, order: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of one order, and where each text's n-grams begin.

    The last characters of a text have no full n-gram; they are hashed with the next
    text's first characters and then left out.
    """
    n = max(len(codes) - order + 1, 0)
    hashed = np.full(n, order, dtype=np.uint64)
    for k in range(order):
        hashed = hashed * np.uint64(BASE) + codes[k:k + n]
    bucket = (mix(hashed) & np.uint64(buckets - 1)).astype(np.int64)
    inside = np.ones(n, dtype=bool)
    for k in range(1, order):
        edge = offsets[1:-1] - k
        inside[edge[(edge >= 0) & (edge < n)]] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    return bucket[inside], kept[np.minimum(offsets, n)]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", buckets: int = BUCKETS,
          orders: tuple[int, ...] = ORDERS) -> LanguageModel:
    """Counts over all rows whose text and language are set, smoothed by one."""
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0), np.float32), np.zeros(0))

    def add(total: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for block in blocks(batches):
            of_row = np.searchsorted(languages, block.rows.column("lang").to_pylist())
            codes, offsets = _characters(block)
            for order in orders:
                bucket, begins = _grams(codes, offsets, order, buckets)
                column = np.repeat(of_row, np.diff(begins))
                total += np.bincount(bucket * len(languages) + column, minlength=len(total))

    counts = summed(labelled, buckets * len(languages), add).reshape(buckets, -1) + 1.0
    log_prob = np.log(counts / counts.sum(axis=0))
    rows = np.array([sizes[x] for x in languages], dtype=float)
    return LanguageModel(languages, log_prob.astype(np.float32), np.log(rows / rows.sum()))


def _has_letter(block) -> np.ndarray:
    """Whether each text has a letter; non-ASCII bytes are looked up as characters."""
    ascii_letters = sum_by_text((LETTER[block.data] & (block.data < 128)).astype(np.int64), block.offsets) > 0
    for i in np.flatnonzero(~ascii_letters):
        text = bytes(block.data[block.offsets[i]:block.offsets[i + 1]]).decode()
        ascii_letters[i] = any(c.isalpha() for c in text)
    return ascii_letters


def predict(docs: DataFrame, model: LanguageModel, carry: list[Column | str], text: str = "text",
            orders: tuple[int, ...] = ORDERS) -> DataFrame:
    """The columns ``carry`` with ``lang_pred`` and its posterior probability ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*carry, F.col(text).alias("_text"))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for block in blocks(batches, "_text"):
            known = _has_letter(block) & bool(model.languages)
            best = np.full(len(known), len(names) - 1)
            certainty = np.zeros(len(known))
            if model.languages:
                total = np.tile(model.log_prior, (len(known), 1))
                codes, offsets = _characters(block)
                for order in orders:
                    bucket, begins = _grams(codes, offsets, order, len(model.log_prob))
                    total += sum_by_text(model.log_prob[bucket], begins)
                likely = np.exp(total - total.max(axis=1, keepdims=True))
                best[known] = total[known].argmax(axis=1)
                certainty[known] = (likely.max(axis=1) / likely.sum(axis=1))[known]
            kept = block.rows.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(names[best], pa.string()), pa.array(certainty)],
                [*kept.schema.names, "lang_pred", "score"])

    return rows.mapInArrow(score, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    fold = held_out("doc_id", 4, 2)
    model = train(docs.where(~fold))
    return predict(docs, model, ["doc_id", fold.alias("held_out")])

"""Learned document quality: random-indexing word vectors, pooled, and a small network.

Random indexing gives every word a fixed sparse random vector, drawn from a hash of the
whole word, so no word list is kept. A word's context vector adds up the random vectors
of the words around it, over the whole corpus: words that occur in like company get like
vectors. Context vectors are stored in a table of fixed size in which every word has
two rows, and two words rarely share both. A document is the mean of its words'
context vectors and of their own random vectors, plus the shape of its text: what kinds
of characters it is made of, how long its words are and how alike neighbouring words
are. A two-layer network turns that into a probability, with a temperature fitted on
rows the weights have not seen.

The network is fitted on at most ``FIT_ROWS`` labelled documents; the word vectors
use all documents.

Defined cases: a null or empty text is scored like any other (its pooled vector is
zero); documents without a label teach only word vectors; without labels of both
kinds every score is the share of ones, or one half when there are no labels; repeated
rows are learned from and scored one by one; extra columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.llm.counts import summed
from stockgap.llm.tables import held_out, labelled_sample, read_table
from stockgap.llm.text_arrays import LETTER, LOWER, Block, RangeHashes, Spans, blocks, byte_class, spans, sum_by_text

ROWS = 1 << 14
WIDTH = 32
OWN_WIDTH = 64
WINDOW = 2
FIT_ROWS = 20_000
HIDDEN = 24
EPOCHS = 60
THRESHOLD = 0.3
# Kinds of bytes: small letters, capitals, digits, full stops and commas, ! and ?, blanks, other signs, non-ASCII.
KINDS = 8
KIND = np.full(256, 6, dtype=np.int64)
for _kind, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), b".,", b"!?", b" \t\n\x0b\x0c\r", (), range(128, 256)]):
    KIND[list(_bytes)] = _kind
WORD = LETTER | byte_class(b"0123456789")


def _words(block: Block) -> tuple[Spans, np.ndarray]:
    """The words of a block (letters and digits) and a hash of each, whole and without regard to A-Z's case."""
    words = spans(block.data, block.offsets, WORD)
    return words, RangeHashes(LOWER[block.data])(words.start, words.end)


def _signed_places(word: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two non-zeros of each word's random vector: their places and signs."""
    return [((word >> np.uint64(shift) & np.uint64(width - 1)).astype(np.int64),
             np.where(word >> np.uint64(shift + 7) & np.uint64(1), 1, -1)) for shift in (0, 8)]


def _rows(word: np.ndarray) -> list[np.ndarray]:
    """The two rows of the context table that belong to each word."""
    return [(word >> np.uint64(shift) & np.uint64(ROWS - 1)).astype(np.int64) for shift in (20, 40)]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of context vectors, without their common part and scaled to length one."""
    def add(total: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for block in blocks(batches):
            words, word = _words(block)
            text = np.repeat(np.arange(len(words.of_text) - 1), np.diff(words.of_text))
            cells, signs = [], []
            for gap in range(1, WINDOW + 1):
                together = text[gap:] == text[:-gap]
                left, right = word[:-gap][together], word[gap:][together]
                for of, company in ((left, right), (right, left)):
                    for place, sign in _signed_places(company, WIDTH):
                        for row in _rows(of):
                            cells.append(row * WIDTH + place)
                            signs.append(sign)
            total += np.bincount(np.concatenate(cells), np.concatenate(signs), len(total)).astype(np.int64)

    vectors = summed(docs.select("text"), ROWS * WIDTH, add).reshape(ROWS, WIDTH).astype(np.float64)
    common = vectors.sum(axis=0)
    common /= np.linalg.norm(common) + 1e-9
    vectors -= np.outer(vectors @ common, common)
    return (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)).astype(np.float32)


FEATURES = WIDTH + OWN_WIDTH + KINDS + 3


def pooled(block: Block, vectors: np.ndarray) -> np.ndarray:
    """One row of features per text."""
    words, word = _words(block)
    texts = len(words.of_text) - 1
    count = np.diff(words.of_text)
    n = np.maximum(count, 1)
    first, second = _rows(word)
    found = vectors[first] + vectors[second]
    text = np.repeat(np.arange(texts), count)
    own = sum(np.bincount(text * OWN_WIDTH + place, sign, texts * OWN_WIDTH) for place, sign in _signed_places(word, OWN_WIDTH))
    alike = np.zeros(len(word))
    if len(word) > 1:
        alike[1:] = np.einsum("ij,ij->i", found[1:], found[:-1])
        alike[words.of_text[:-1][count > 0]] = 0
    size = np.diff(block.offsets)
    kinds = np.bincount(np.repeat(np.arange(texts), size) * KINDS + KIND[block.data], minlength=texts * KINDS)
    return np.column_stack([
        sum_by_text(found, words.of_text) / n[:, None], own.reshape(texts, OWN_WIDTH) / n[:, None],
        kinds.reshape(texts, KINDS) / np.maximum(size, 1)[:, None], sum_by_text(alike, words.of_text) / n,
        np.log1p(sum_by_text((words.end - words.start).astype(np.float64), words.of_text) / n), np.log1p(count)])


@dataclass(frozen=True)
class Network:
    """Two layers on standardised features; ``temperature`` softens the outcome."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 11) -> Network:
    """Adam on the log loss over four fifths of the rows, the temperature on the rest."""
    mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    scale = (x.std(axis=0) if len(x) else 0 * mean) + 1e-6
    share = y.mean() if len(y) else 0.5
    if share in (0, 1) or len(y) < 10:
        share = min(max(share, 0.01), 0.99)
        return Network(mean, scale, np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    fit, check = order[len(y) // 5:], order[:len(y) // 5]
    z = (x - mean) / scale
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(fit), max(len(fit) // 128, 1)):
            hidden = np.tanh(z[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden ** 2)
            slopes = [z[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2],
                      np.array([error.sum()])]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                weights[k] -= 0.005 * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    net = Network(mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]))
    logit, sign = net.logit(x[check]), 2 * y[check] - 1
    temperature = min(np.geomspace(0.5, 8, 40), key=lambda t: np.logaddexp(0, -sign * logit / t).sum())
    return Network(mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]), float(temperature))


def features(rows: DataFrame, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature matrix and labels of a bounded (text, label) table."""
    shared = rows.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            x = pooled(block, shared.value)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("label"), pa.array(list(x), pa.list_(pa.float64()))], ["label", "x"])

    found = rows.mapInArrow(run, "label int, x array<double>").toArrow()
    y = found.column("label").to_numpy().astype(float)
    return found.column("x").combine_chunks().flatten().to_numpy().reshape(len(y), FEATURES), y


def score(docs: DataFrame, vectors: np.ndarray, net: Network, carry: list[Column | str], text: str = "text") -> DataFrame:
    """The columns ``carry`` with ``score``, the probability of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, net))
    rows = docs.select(*carry, F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, net = shared.value
        for block in blocks(batches, "_text"):
            kept = block.rows.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(net.probability(pooled(block, vectors)))], [*kept.schema.names, "score"])

    return rows.mapInArrow(run, rows.drop("_text").schema.add("score", "double"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned quality of every document; a fifth of the labels is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    vectors = word_vectors(docs)
    sample = labelled_sample(docs, labels.where(~held_out("doc_id", 5, 0)), "quality", FIT_ROWS)
    net = fit_network(*features(sample, vectors))
    scored = score(docs, vectors, net, ["doc_id", held_out("doc_id", 5, 0).alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

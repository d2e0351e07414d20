"""Fill-in-the-middle training texts: a document cut in three and put in another order.

A model learns to fill gaps from texts whose middle part is moved to the end. Cuts
fall between tokens (runs of ASCII letters, or single other characters), so the
operator must turn "after the k-th token" into a place in the text. It does so with a
learned rank index: the offsets of all token boundaries are fitted by straight
segments whose error is bounded, which predict any boundary from its rank, and one
signed byte a boundary holds what the prediction missed, so every cut is exact.
The index takes about a byte a boundary instead of eight.

Texts are walked in blocks of about a megabyte, one index a block; a longer text makes
a longer block. Nothing is shuffled.

Defined cases: a null or empty text has no tokens and stays plain; so does a text that
already holds a marker; a null id draws like the empty id; repeated rows are cut alike;
columns beside the id and the text are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.llm.tables import read_table, whole_text
from stockgap.llm.text_arrays import blocks, byte_class

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = "1:"
MOVED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
# The largest miss a residual byte can hold, less one for rounding.
MAX_MISS = 126
ASCII_LETTER = byte_class(bytes([*range(65, 91), *range(97, 123)]))


class BoundaryIndex:
    """Rank to offset for sorted boundaries: bounded-error segments plus stored residuals."""

    def __init__(self, offsets: np.ndarray, max_miss: int = MAX_MISS):
        first, slopes = [], []
        start = 0
        while start < len(offsets):
            length, slope = _longest_segment(offsets, start, max_miss)
            first.append(start)
            slopes.append(slope)
            start += length
        self.first = np.array(first, dtype=np.int64)
        self.origin = offsets[self.first] if first else np.zeros(0, dtype=np.int64)
        self.slope = np.array(slopes)
        self.residual = np.zeros(0, dtype=np.int8)
        self.residual = (offsets - self.predict(np.arange(len(offsets)))).astype(np.int8)

    def predict(self, rank: np.ndarray) -> np.ndarray:
        """The offset the segments give, off by at most ``max_miss`` and the rounding."""
        segment = np.searchsorted(self.first, rank, side="right") - 1
        return self.origin[segment] + np.rint(self.slope[segment] * (rank - self.first[segment])).astype(np.int64)

    def offset(self, rank: np.ndarray) -> np.ndarray:
        """The exact offset of each boundary."""
        return self.predict(rank) + self.residual[rank]


def _longest_segment(offsets: np.ndarray, start: int, max_miss: int) -> tuple[int, float]:
    """Boundaries from ``start`` that one line through the first can predict, and its slope.

    Every boundary narrows the slopes that still pass near enough to all of them;
    the segment ends where none is left.
    """
    lowest, highest, done, slope = -np.inf, np.inf, 1, 0.0
    step = 1 << 12
    while start + done < len(offsets):
        part = offsets[start + done:start + done + step] - offsets[start]
        run = np.arange(done, done + len(part))
        low = np.maximum(np.maximum.accumulate((part - max_miss) / run), lowest)
        high = np.minimum(np.minimum.accumulate((part + max_miss) / run), highest)
        open_ = low <= high
        fits = len(part) if open_.all() else int(np.argmin(open_))
        if fits:
            lowest, highest = low[fits - 1], high[fits - 1]
            slope = (lowest + highest) / 2
        done += fits
        if fits < len(part):
            break
        step *= 2
    return done, float(slope)


def _draws(doc_id: str, seed: str) -> list[Column]:
    """Four repeatable random numbers of a document, below 2^32."""
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"_h{k + 1}") for k in range(4)]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: str = SEED,
                   moved_percent: int = MOVED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Every document as a training text.

    Columns: the id, ``n`` tokens, ``form`` (``plain``; ``psm``: prefix, suffix, middle;
    ``spm``: suffix first), ``prefix_chars`` and ``middle_chars`` (null when plain) and
    ``output``.
    """
    body = whole_text(text)
    plain = (body == "") | body.contains(PREFIX) | body.contains(SUFFIX) | body.contains(MIDDLE)
    drawn = docs.select(F.col(doc_id), body.alias("_text"), plain.alias("_marked"), *_draws(doc_id, seed))
    form = (F.when(F.col("_marked") | (F.col("_h3") % 100 >= moved_percent), "plain")
            .when(F.col("_h4") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = drawn.select(F.col(doc_id), form.alias("form"), "_h1", "_h2", "_text")
    schema = (docs.select(doc_id).schema.add("n", "long").add("form", "string").add("prefix_chars", "long")
              .add("middle_chars", "long").add("output", "string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            starts_char = (block.data & 0xC0) != 0x80
            letter = ASCII_LETTER[block.data]
            opens = starts_char.copy()
            opens[1:] &= ~(letter[1:] & letter[:-1])
            if len(opens):
                opens[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
            boundaries = np.append(np.flatnonzero(opens), len(block.data))
            first = np.searchsorted(boundaries, block.offsets)
            n = np.diff(first)
            draws = np.stack([block.rows.column(h).to_numpy() for h in ("_h1", "_h2")]) % (n + 1)
            index = BoundaryIndex(boundaries)
            left = index.offset(first[:-1] + draws.min(axis=0))
            right = index.offset(first[:-1] + draws.max(axis=0))
            chars = np.append(0, np.cumsum(starts_char))
            forms = block.rows.column("form").to_pylist()
            data = block.data.tobytes()
            output = [_arranged(data, *cut) for cut in zip(forms, block.offsets.tolist(), left.tolist(), right.tolist(),
                                                           block.offsets[1:].tolist())]
            is_plain = np.array([f == "plain" for f in forms], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(0), pa.array(n), block.rows.column("form"),
                 pa.array(chars[left] - chars[block.offsets[:-1]], mask=is_plain),
                 pa.array(chars[right] - chars[left], mask=is_plain),
                 pa.array(output, pa.binary()).cast(pa.string())], schema.names)

    return rows.mapInArrow(run, schema)


def _arranged(data: bytes, form: str, start: int, left: int, right: int, end: int) -> bytes:
    if form == "plain":
        return data[start:end]
    prefix, middle, suffix = data[start:left], data[left:right], data[right:end]
    if form == "spm":
        return b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle])
    return b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle])


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text an output was made from."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(F.col(form) == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(F.col(form) == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(F.col(output)))


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its cuts, and digests of its training text and of the text rebuilt from that."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
                       F.sha2(F.encode(original_text(), "UTF-8"), 256).alias("restored_sha256"))

"""Exact removal of long repeated strings: bytes covered by a string that also starts earlier.

Every string of ``LENGTH`` bytes counts, at any position and across documents.
Comparing all of them would shuffle the corpus many times over, so strings are
compared in two steps, always by hashes that prefix sums give in constant time:

1. Each string of the wanted length is assigned to the lowest-hashed short gram
   inside it. Neighbouring strings mostly share that gram, and their union is one
   stretch, about one for every forty bytes. Equal stretches hold equal strings,
   so all but the earliest are repeats throughout.
2. Where a gram stands in different stretches, as at the ends of a copied passage,
   the strings of those stretches are compared one by one, as far as the bytes that
   a quarter of them have in common occur in another stretch too.

A task first settles what repeats within its own rows and passes on only the
earliest of each, so a passage found in a third of all documents reaches the
shuffle once per task. Repeats are then read off a sorted stream in constant memory.

The texts are laid out once by id in the shared work folder; both later joins read
them from there without shuffling text.

Defined cases: a null or short text loses nothing; a row with a null id is left as it
is and counts for no other; exact repeats of a row under one id are left as they are
(other rows must not share an id); extra columns are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.llm.tables import read_table, whole_text
from stockgap.llm.text_arrays import RangeHashes, blocks, mix
from stockgap.session import work_folder

LENGTH = 100
GRAM = 24
# Stretches a task gathers before it settles repeats among them.
HELD_ROWS = 1_000_000
COLUMNS = ["h", "c", "doc", "start", "facts"]
ROWS = "h long, c long, doc long, start long, facts long"
# A stretch's facts in one number: how many strings it holds, where its gram's string
# starts, and a short hash of what each quarter of the strings has in common.
COUNT_BITS, KEY_BITS, QUARTERS = 9, 11, 4


def _count(facts: np.ndarray) -> np.ndarray:
    return facts & ((1 << COUNT_BITS) - 1)


def _pack_facts(hashes: RangeHashes, first, last, gram_at, length: int, gram: int) -> np.ndarray:
    facts = (last - first + 1) | (gram_at - first) << COUNT_BITS
    step = -(-(length - gram + 1) // QUARTERS)
    for quarter in range(QUARTERS):
        # Strings starting in (top - step, top] all hold the bytes from top on, less a step.
        top = gram_at - quarter * step
        some = (np.minimum(top, last) > np.maximum(top - step, first - 1))
        key = np.zeros(len(first), dtype=np.int64)
        key[some] = (hashes(top[some], top[some] + length - step + 1) >> np.uint64(64 - KEY_BITS)).astype(np.int64)
        facts |= key << (2 * COUNT_BITS + quarter * KEY_BITS)
    return facts


def _open_quarters(h, start, facts, whole, length: int, gram: int):
    """(row, first, end) of the strings that may repeat in another stretch of the same gram."""
    step = -(-(length - gram + 1) // QUARTERS)
    top = start + ((facts >> COUNT_BITS) & ((1 << COUNT_BITS) - 1))
    rows, firsts, ends = [], [], []
    for quarter in range(QUARTERS):
        key = (facts >> (2 * COUNT_BITS + quarter * KEY_BITS)) & ((1 << KEY_BITS) - 1)
        first = np.maximum(top - (quarter + 1) * step + 1, start)
        end = np.minimum(top - quarter * step + 1, start + _count(facts))
        some = np.flatnonzero(end > first)
        _, group, size = np.unique(mix(h[some].view(np.uint64)) + key[some].view(np.uint64),
                                   return_inverse=True, return_counts=True)
        some = some[(size[group] > 1) | whole[some]]
        rows.append(some)
        firsts.append(first[some])
        ends.append(end[some])
    return np.concatenate(rows), np.concatenate(firsts), np.concatenate(ends)


def stretches(hashes: RangeHashes, offsets: np.ndarray, length: int, gram: int):
    """(gram hash, stretch hash, first, facts) of the runs of strings that share their lowest gram."""
    size = int(offsets[-1])
    if size < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    at = np.arange(size - gram + 1)
    grams = hashes(at, at + gram)
    # Hash above, position below: the minimum is the leftmost lowest gram.
    lowest = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width, done = length - gram + 1, 1
    while 2 * done <= width:
        lowest = np.minimum(lowest[:-done], lowest[done:])
        done *= 2
    if done < width:
        lowest = np.minimum(lowest[:len(lowest) - (width - done)], lowest[width - done:])
    chosen = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    end = np.repeat(offsets[1:], np.diff(offsets))[:len(chosen)]
    whole = at[:len(chosen)] + length <= end
    opens, closes = whole.copy(), whole.copy()
    same = (chosen[1:] == chosen[:-1]) & whole[1:] & whole[:-1]
    opens[1:] &= ~same
    closes[:-1] &= ~same
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    return (grams[chosen[first]], hashes(first, last + length), first,
            _pack_facts(hashes, first, last, chosen[first], length, gram))


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x).view(np.int64)) for x in columns], COLUMNS)


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Ranges per document in order of their start, overlapping neighbours joined."""
    order = np.lexsort((end, start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return doc[first], start[first], np.maximum.reduceat(end, first)


class _Earliest:
    """Settles repeats inside a task: passes on the earliest of equal rows, the others as ranges.

    A settled range is a row with negative facts, its length.
    """

    def __init__(self, length: int):
        self.length, self.held, self.size = length, [], 0

    def add(self, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append(columns)
        self.size += len(columns[0])
        if self.size >= HELD_ROWS:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            h, c, doc, start, facts = map(np.concatenate, zip(*self.held))
            self.held, self.size = [], 0
            order = np.lexsort((start, doc, c, h))
            h, c, doc, start, facts = h[order], c[order], doc[order], start[order], facts[order]
            new = np.ones(len(h), dtype=bool)
            new[1:] = (h[1:] != h[:-1]) | (c[1:] != c[:-1])
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            again = (doc != doc[first]) | (start != start[first])
            d, a, b = _merged(doc[again], start[again], start[again] + _count(facts[again]) - 1 + self.length)
            yield _batch(mix(mix(d.view(np.uint64)) + a.view(np.uint64)), np.zeros_like(d), d, a, a - b)
            for part in np.array_split(np.flatnonzero(new), max(1, new.sum() >> 16)):
                yield _batch(h[part], c[part], doc[part], start[part], facts[part])


def _resolve(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by hash and place: repeats become ranges, ambiguous strings stay open.

    Output rows are (doc, start, end, open). One row is held back between batches;
    a gram whose stretches go on in the next batch has all their strings left open.
    """
    held, held_shared = None, False
    for batch in batches:
        columns = np.stack([batch.column(i).to_numpy() for i in range(5)])
        settled = columns[4] < 0
        yield _ranges(columns[2, settled], columns[3, settled], columns[3, settled] - columns[4, settled], False)
        columns = columns[:, ~settled]
        if held is not None:
            columns = np.concatenate([held, columns], axis=1)
        if not columns.shape[1]:
            continue
        h, c, doc, start, facts = columns
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (c[1:] != c[:-1])
        opens = np.flatnonzero(new)
        first = opens[np.cumsum(new) - 1]
        again = (doc != doc[first]) | (start != start[first])
        yield _ranges(*_merged(doc[again], start[again], start[again] + _count(facts[again]) - 1 + length), False)
        grams = h[opens]
        shared = np.zeros(len(opens), dtype=bool)
        shared[1:] = grams[1:] == grams[:-1]
        shared[:-1] |= shared[1:]
        whole = grams == grams[-1]
        if held_shared:
            shared[0] = True
            whole |= grams == grams[0]
        unclear = np.flatnonzero(shared[:-1])
        # The last row is only there to be compared with; its own strings wait for the next batch.
        among = np.append(unclear, len(opens) - 1)
        row, a, b = _open_quarters(grams[among], start[opens[among]], facts[opens[among]], whole[among], length, gram)
        mine = row < len(unclear)
        yield _ranges(doc[opens[among[row[mine]]]], a[mine], b[mine], True)
        held, held_shared = columns[:, opens[-1:]], bool(shared[-1])
    if held is not None and held_shared:
        yield _ranges(held[2], held[3], held[3] + _count(held[4]), True)


def _ranges(doc, start, end, is_open: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(start), pa.array(end), pa.array(np.full(len(doc), is_open))], ["doc", "start", "end", "open"])


def _settle(rows: DataFrame, length: int, gram: int) -> DataFrame:
    return (rows.repartition("h").sortWithinPartitions("h", "c", "doc", "start")
            .mapInArrow(lambda b: _resolve(b, length, gram), "doc long, start long, end long, open boolean").checkpoint())


def _by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def _texts_by_id(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The texts in a table bucketed by id under the shared work folder."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"texts_{uuid.uuid4().hex}"
    (docs.select(F.col(doc_id).cast("long").alias("doc"), whole_text(text).alias("text"))
     .write.bucketBy(buckets, "doc").option("path", work_folder(spark, "texts")).option("compression", "zstd").saveAsTable(name))
    return spark.table(name)


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): ``kept`` holds the bytes that stay."""
    texts = _texts_by_id(docs, doc_id, text)

    def whole_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = _Earliest(length)
        for block in blocks(batches):
            h, c, first, facts = stretches(RangeHashes(block.data), block.offsets, length, gram)
            row = np.searchsorted(block.offsets, first, side="right") - 1
            yield from earliest.add(h.view(np.int64), c.view(np.int64), block.rows.column("doc").to_numpy()[row],
                                    first - block.offsets[row], facts)
        yield from earliest.flush()

    def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = _Earliest(length)
        for block in blocks(batches):
            starts, ends = block.rows.column("starts"), block.rows.column("ends")
            row = np.repeat(np.arange(block.rows.num_rows), starts.value_lengths().to_numpy())
            first, n = starts.flatten().to_numpy(), ends.flatten().to_numpy() - starts.flatten().to_numpy()
            row, first = np.repeat(row, n), np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
            at = first + block.offsets[row]
            yield from earliest.add(RangeHashes(block.data)(at, at + length).view(np.int64), np.zeros_like(first),
                                    block.rows.column("doc").to_numpy()[row], first, np.ones_like(first))
        yield from earliest.flush()

    found = _settle(texts.where("doc IS NOT NULL").mapInArrow(whole_stretches, ROWS), length, gram)
    unclear = texts.join(_by_document(found.where("open")), "doc")
    more = _settle(unclear.mapInArrow(single_strings, ROWS), length, gram)
    removed = _by_document(found.where("NOT open").unionByName(more.where("NOT open")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            spans, kept = [], []
            for i, (starts, ends) in enumerate(zip(block.rows.column("starts"), block.rows.column("ends"))):
                body = block.data[block.offsets[i]:block.offsets[i + 1]]
                gone = np.zeros(len(body), dtype=bool)
                if starts.is_valid:
                    change = np.bincount(starts.values.to_numpy(), minlength=len(body) + 1)
                    change -= np.bincount(ends.values.to_numpy(), minlength=len(body) + 1)
                    gone = np.cumsum(change[:-1]) > 0
                    body = body[~gone]
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(len(gone) and gone[0]))
                kept.append(body.tobytes())
            n = np.diff(block.offsets)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc"), pa.array(n), pa.array(n - [len(k) for k in kept]),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(removed, "doc", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed, and a digest of the bytes that stay."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

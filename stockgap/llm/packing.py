"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and a rest. The
pieces of a group are then spread over as few sequences as their total needs by
Karmarkar-Karp multiway differencing: every piece starts as a partial partition
of its own, and the two partitions with the largest spread are merged, heavy
parts meeting light ones, until one partition with nearly equal parts is left.
If a part exceeds the capacity, the group gets one more sequence.

Each task packs its own documents in groups of bounded size as they stream by,
so no token is shuffled and a lost task is simply packed again.

Defined cases: a null or empty text is a document holding only the end token;
repeated rows are packed one by one; extra columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.llm.tables import read_table, whole_text
from stockgap.llm.word_tokens import word_tokens

CAPACITY = 4096
END_ID = 2
GROUP_SEQUENCES = 128
TOKENIZER_FILE = "word_bpe_49k.json"


def difference(lengths: np.ndarray, parts: int) -> np.ndarray:
    """The part of each length in a near-equal partition into ``parts`` parts."""
    n = len(lengths)
    sums = [None] * (2 * n - 1)
    order = [None] * (2 * n - 1)
    heap = []
    for i, length in enumerate(lengths.tolist()):
        sums[i] = np.zeros(parts, dtype=np.int64)
        sums[i][-1] = length
        heap.append((-length, i))
    heapq.heapify(heap)
    merged = {}
    for node in range(n, 2 * n - 1):
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        joined = sums[a] + sums[b][::-1]
        order[node] = np.argsort(joined, kind="stable")
        joined = joined[order[node]]
        # Only differences between the parts matter from here on.
        sums[node] = joined - joined[0]
        sums[a] = sums[b] = None
        merged[node] = (a, b)
        heapq.heappush(heap, (-int(sums[node][-1]), node))
    part_of = [None] * (2 * n - 1)
    part_of[-1] = np.arange(parts)
    for node in range(2 * n - 2, n - 1, -1):
        a, b = merged[node]
        at = np.empty(parts, dtype=np.int64)
        at[order[node]] = part_of[node]
        part_of[a], part_of[b], part_of[node] = at, at[::-1], None
    return np.array([part_of[i][-1] for i in range(n)], dtype=np.int64)


def spread(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, none holding more than ``capacity`` tokens."""
    full = lengths == capacity
    sequence = np.empty(len(lengths), dtype=np.int64)
    rest = np.flatnonzero(~full)
    parts = 0
    if len(rest):
        parts = -(-int(lengths[rest].sum()) // capacity)
        while True:
            chosen = difference(lengths[rest], parts)
            if np.bincount(chosen, weights=lengths[rest]).max() <= capacity:
                break
            parts += 1
        sequence[rest] = chosen
    sequence[full] = parts + np.arange(full.sum())
    return sequence


def _pack_group(pieces: list[tuple], capacity: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces (row, start, ids, document tokens) with their sequence and offset."""
    lengths = np.array([len(p[2]) // 4 for p in pieces], dtype=np.int64)
    sequence = spread(lengths, capacity)
    by_sequence = np.argsort(sequence, kind="stable")
    before = np.cumsum(lengths[by_sequence]) - lengths[by_sequence]
    opens = np.flatnonzero(np.diff(sequence[by_sequence], prepend=-1))
    offset = np.empty(len(pieces), dtype=np.int64)
    offset[by_sequence] = before - np.repeat(before[opens], np.diff(np.append(opens, len(pieces))))
    doc, start, ids, total = zip(*pieces)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(lengths), pa.array(ids, pa.binary()),
         pa.array(total, pa.int64()), pa.array(sequence + first_sequence), pa.array(offset)],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return batch, int(sequence.max()) + 1


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
         group_sequences: int = GROUP_SEQUENCES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: its token ids (little-endian unsigned 32-bit) and its place.

    ``sequence_id`` joins the task's number and a running number within the task.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(shared.value)
        next_sequence = TaskContext.get().partitionId() << 36
        pieces, held = [], 0
        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids = tokens.text(body.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    pieces.append((doc, start, piece, total))
                    held += len(piece) // 4
                if held >= group_sequences * capacity:
                    packed, used = _pack_group(pieces, capacity, next_sequence)
                    yield packed
                    next_sequence += used
                    pieces, held = [], 0
        if pieces:
            yield _pack_group(pieces, capacity, next_sequence)[0]

    return docs.select(F.col(doc_id).cast("long"), whole_text(text)).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with a checksum of their token ids and their place."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack(read_table(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")

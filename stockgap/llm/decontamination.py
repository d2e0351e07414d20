"""Benchmark decontamination: find documents that hold an evaluation item, edits included.

1. Seeds are short letter grams that an edited copy still shares with its item: two
   neighbouring four-byte grams, with at most one letter changed, lost or added
   between them. Every byte of every document is looked up; no gram is too common.
2. In a copy the seeds line up: they name nearly the same starting place. Where enough
   of an item's seeds do, the stretch around that place is compared.
3. Stretches are verified by exact edit distance.

Items under ``SHORT_ITEM`` bytes have few seeds to lose, so their seeds are single
four-byte grams.

The benchmark is a stated query set: it is read in blocks of bounded size, and each
block is held against all documents in one pass without a shuffle.

Texts are compared in UTF-8 bytes with A-Z in lower case and every run of blanks as
one space.

Defined cases: a null text matches nothing; null items and single words are no
evidence and match nothing, where four letters of a script written without blanks count
as more than a word; repeated rows are searched one by one; documents may carry any
extra columns; with an empty benchmark nothing matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.llm.tables import read_table
from stockgap.llm.text_arrays import BLANK, LOWER, blocks, mix

MIN_SIMILARITY = 0.8
ITEM_BLOCK_BYTES = 4 << 20
# Items searched for at once, and shared seeds held at once: they bound a task's memory.
SHARE_BYTES = 128 << 10
MOST_HITS = 4 << 20
GRAM = 4
SHORT_ITEM = 64
# A longer item needs one aligned seed for each so many bytes.
BYTES_PER_SEED = 10
TABLE_BITS = 22
# Thai to Tibetan, Burmese, Khmer, kana and Han: scripts that put no blanks between words.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normalised(text: str) -> bytes:
    return b" ".join(text.encode().lower().split())


def is_evidence(text: str) -> bool:
    """Whether an item says more than a single word."""
    return len(normalised(text).split()) > 1 or len(UNSPACED.findall(text)) >= 4


def squeezed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case with every run of blanks as one space, and their offsets."""
    blank = BLANK[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    return np.where(blank, np.uint8(32), LOWER[data])[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def seeds(data: np.ndarray, short: bool) -> Iterator[tuple[np.ndarray, int]]:
    """Hashes of the seeds that start at each byte, with the bytes they span."""
    if len(data) < 2 * GRAM + 1:
        data = np.concatenate([data, np.zeros(2 * GRAM + 1, np.uint8)])
    n = len(data) - GRAM + 1
    gram = sum(data[k:n + k].astype(np.uint64) << np.uint64(8 * k) for k in range(GRAM))
    if short:
        yield mix(gram), GRAM
        return
    for step in (GRAM, GRAM + 1):
        yield mix(gram[:-step] | gram[step:] << np.uint64(32)), step + GRAM


@dataclass(frozen=True)
class Share:
    """Seeds of some items by hash: seed k is found at the postings first[k] to first[k + 1]."""

    known: np.ndarray     # whether any seed has these leading hash bits
    keys: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    short: bool


@dataclass(frozen=True)
class ItemBlock:
    ids: list
    texts: list[bytes]
    shares: list[Share]


def _share(texts: list[bytes], chosen: list[int], short: bool) -> Share:
    offsets = np.cumsum([0] + [len(texts[i]) for i in chosen])
    keys, item, place = [], [], []
    for key, size in seeds(np.frombuffer(b"".join(texts[i] for i in chosen), np.uint8), short):
        at = np.arange(min(len(key), offsets[-1]))
        of = np.searchsorted(offsets, at, side="right") - 1
        whole = at + size <= offsets[of + 1]
        keys.append(key[at[whole]])
        item.append(np.array(chosen)[of[whole]])
        place.append((at - offsets[of])[whole])
    keys, item, place = map(np.concatenate, (keys, item, place))
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    known = np.zeros(1 << TABLE_BITS, dtype=bool)
    known[keys >> np.uint64(64 - TABLE_BITS)] = True
    return Share(known, keys, np.append(first, len(order)), item[order], place[order], short)


def index_items(items: list[tuple]) -> ItemBlock:
    """(id, text) items with their seeds, in shares of bounded size."""
    texts = [normalised(t) for _, t in items]
    shares = []
    for short in (True, False):
        chosen, size = [], 0
        for i, text in enumerate(texts):
            if (len(text) < SHORT_ITEM) == short and len(text) >= GRAM:
                chosen.append(i)
                size += len(text)
            if chosen and (size >= SHARE_BYTES or i == len(texts) - 1):
                shares.append(_share(texts, chosen, short))
                chosen, size = [], 0
    return ItemBlock([i for i, _ in items], texts, shares)


def item_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                block_bytes: int = ITEM_BLOCK_BYTES) -> Iterator[ItemBlock]:
    """The benchmark in blocks of bounded size, streamed through the driver one by one."""
    held, size = [], 0
    for row in benchmark.where(F.col(text).isNotNull()).select(item_id, text).toLocalIterator():
        if not is_evidence(row[1]):
            continue
        held.append((row[0], row[1]))
        size += len(row[1])
        if size >= block_bytes:
            yield index_items(held)
            held, size = [], 0
    if held:
        yield index_items(held)


def edit_distance_within(pattern: bytes, text: bytes) -> int:
    """Smallest edit distance between ``pattern`` and any part of ``text``.

    Bit-parallel dynamic programming; a column of the table is one integer.
    """
    masks: dict[int, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rises, falls, score = full, 0, len(pattern)
    best = score
    for c in text:
        match = masks.get(c, 0)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        up = falls | (full & ~(diagonal | rises))
        down = rises & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        best = min(best, score)
    return best


def _lined_up(at: np.ndarray, seed: np.ndarray, offsets: np.ndarray, share: Share, sizes: np.ndarray,
              edits: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, item, first byte, last byte) of starting places that enough seeds agree on."""
    n = share.first[seed + 1] - share.first[seed]
    longest = int((sizes + edits).max())
    if n.sum() > MOST_HITS and at.max() - at.min() > 4 * longest:
        middle = (at.max() + at.min()) // 2
        for part in (at < middle + longest, at >= middle):
            if part.any():
                yield from _lined_up(at[part], seed[part], offsets, share, sizes, edits)
        return
    # Texts are laid out with room between them, items one after the other: one number per hit.
    room = 2 * longest
    text = np.searchsorted(offsets, at, side="right") - 1
    posting = np.repeat(share.first[seed] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    width = offsets[-1] + (len(offsets) + 2) * room
    hit = np.repeat(at + (text + 1) * room, n) - share.place[posting] + share.item[posting] * width
    hit.sort()
    item = hit // width
    if share.short:
        needed = np.maximum(sizes - GRAM + 1 - GRAM * edits, 1)
    else:
        needed = np.maximum(sizes // BYTES_PER_SEED, 1)
    last = np.arange(len(hit)) + needed[item] - 1
    enough = np.flatnonzero((last < len(hit)) & (hit[np.minimum(last, len(hit) - 1)] - hit <= edits[item]))
    if len(enough):
        hit, item = hit[enough], item[enough]
        new = np.append(True, hit[1:] - hit[:-1] > edits[item[1:]])
        opens, closes = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(hit)) - 1
        item = item[opens]
        begin = hit[opens] - item * width
        text = np.searchsorted(offsets[:-1] + np.arange(1, len(offsets)) * room - longest, begin, side="right") - 1
        shift = item * width + (text + 1) * room
        yield text, item, hit[opens] - shift, hit[closes] - shift + edits[item]


def candidates(data: np.ndarray, offsets: np.ndarray, share: Share, sizes: np.ndarray,
               edits: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, begin, end) of every stretch that may hold a copy of an item."""
    at, seed = [], []
    for key, size in seeds(data, share.short):
        place = np.flatnonzero(share.known[key >> np.uint64(64 - TABLE_BITS)])
        found = np.minimum(np.searchsorted(share.keys, key[place]), len(share.keys) - 1)
        same = share.keys[found] == key[place]
        place, found = place[same], found[same]
        whole = place + size <= np.append(offsets, offsets[-1])[np.searchsorted(offsets, place, side="right")]
        at.append(place[whole])
        seed.append(found[whole])
    at, seed = np.concatenate(at), np.concatenate(seed)
    if len(at):
        for text, item, low, high in _lined_up(at, seed, offsets, share, sizes, edits):
            begin = np.maximum(low - edits[item], offsets[text])
            end = np.minimum(high + sizes[item] + edits[item], offsets[text + 1])
            yield from zip(text.tolist(), item.tolist(), begin.tolist(), end.tolist())


def matches(batch: pa.RecordBatch, items: ItemBlock, text: str, min_similarity: float):
    """Rows of a batch with the items they hold and the edit distance, best place only."""
    sizes = np.array([len(t) for t in items.texts])
    edits = np.floor((1 - min_similarity) * sizes + 1e-9).astype(np.int64)
    best: dict[tuple[int, int], int] = {}
    before = 0
    for block in blocks(iter([batch]), text):
        data, offsets = squeezed(block.data, block.offsets)
        for share in items.shares:
            for row, item, begin, end in candidates(data, offsets, share, sizes, edits):
                distance = edit_distance_within(items.texts[item], data[begin:end].tobytes())
                if distance <= edits[item]:
                    key = (before + row, item)
                    best[key] = min(distance, best.get(key, distance))
        before += block.rows.num_rows
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id") -> DataFrame:
    """(doc_id, item_id, distance, similarity) for every document and item it holds."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = source.select("doc_id").schema.add(
        "item_id", benchmark.schema[item_id].dataType).add("distance", "long").add("similarity", "double")
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, item_id):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                best = matches(batch, items, "text", min_similarity)
                rows = [row for row, _ in best]
                sizes = np.array([len(items.texts[i]) for _, i in best], dtype=float)
                distance = np.array(list(best.values()), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())),
                     pa.array(items.ids).take(pa.array([i for _, i in best], pa.int64())),
                     pa.array(distance), pa.array(1 - distance / sizes)],
                    ["doc_id", "item_id", "distance", "similarity"])

        found = found.unionByName(source.mapInArrow(run, schema))
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                           text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The documents that hold no item, all columns kept; rows are filtered where they lie."""
    for items in item_blocks(benchmark, item_id):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, _ in matches(batch, shared.value, text, min_similarity)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how closely it matches."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

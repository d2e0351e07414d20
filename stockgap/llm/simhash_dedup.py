"""Near-duplicate groups by SimHash, linked with the generalised pigeonhole principle.

A fingerprint has 64 bits, each the majority vote of the text's shingle hashes.
Two fingerprints link when at most ``max_bits`` bits differ. To find the links
without comparing all pairs, the bits are split into parts and each part gets a
threshold of its own; if the thresholds plus one add up to ``max_bits`` + 1, any
linked pair is within the threshold in at least one part.

* Bits that vary together go into one part, so the other parts stay selective.
* Thresholds come from dynamic programming over the estimated number of probes
  and candidates, for every number of parts; the cheapest plan wins.
* Fingerprints that share a part's key are probed, and only pairs verified on all
  64 bits link.
* A key shared by very many fingerprints is never compared pairwise: its members
  meet at common neighbours, groups of at most one ball of fingerprints.

Equal fingerprints are one point, so copies cost nothing. Links become groups by
connected components over the points.

Defined cases: a null text, or one without words, has fingerprint zero and links
like any other; a null id never names a group unless all its members' are null;
extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockgap.llm.components import connected_components
from stockgap.llm.counts import summed
from stockgap.llm.tables import read_table, unused_name, whole_text
from stockgap.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
# Keys shared by more fingerprints than this take the common-neighbour way.
PAIRWISE_LIMIT = 128


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote of the XXH64 hashes of all word shingles, A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)]
        votes += _bits(part).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per unsigned 64-bit value, lowest bit first."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, fp) per document, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text)).mapInArrow(run, "doc_id long, fp long")


@dataclass(frozen=True)
class Part:
    """Some of the bits and how many of them may differ within a probe."""

    bits: tuple[int, ...]
    threshold: int

    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """What to change in a key to reach every key within the threshold."""
        return [_signed(sum(1 << b for b in chosen))
                for r in range(self.threshold + 1) for chosen in combinations(self.bits, r)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def bit_statistics(points: DataFrame) -> tuple[int, np.ndarray]:
    """Number of points and, for each pair of bits, how often both are set."""
    def add(total: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy().view(np.uint64)).astype(np.float32)
            total[:-1] += (bits.T @ bits).astype(np.int64).ravel()
            total[-1] += len(bits)
    total = summed(points.select("fp"), BITS * BITS + 1, add)
    return int(total[-1]), total[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Parts of nearly equal size, each grown around the most correlated bits left."""
    share = both.diagonal() / max(n, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    alike = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = -(-len(left) // (parts - part))
        rest = sorted(left)
        group = [rest[int(alike[np.ix_(rest, rest)].sum(axis=1).argmax())]]
        while len(group) < size:
            rest = sorted(left - set(group))
            group.append(rest[int(alike[np.ix_(rest, group)].mean(axis=1).argmax())])
        groups.append(sorted(group))
        left -= set(group)
    return groups


def _near_share(differ: np.ndarray, limit: int) -> np.ndarray:
    """Chance that at most 0, 1, ... ``limit`` of some bits differ between two points."""
    exact = np.zeros(limit + 1)
    exact[0] = 1
    for p in differ:
        exact[1:] = exact[1:] * (1 - p) + exact[:-1] * p
        exact[0] *= 1 - p
    return np.cumsum(exact)


def plan_parts(n: int, both: np.ndarray, max_bits: int = MAX_BITS) -> list[Part]:
    """The cheapest parts and thresholds by estimated probes plus candidate pairs."""
    share = both.diagonal() / max(n, 1)
    differ = 2 * share * (1 - share)
    best_cost, best_plan = np.inf, []
    for count in range(1, max_bits + 2):
        # cheapest[u]: cost and parts once u of the max_bits + 1 units are allotted;
        # a part with u units has threshold u - 1 and is skipped with none.
        cheapest = {0: (0.0, [])}
        for bits in group_bits(n, both, count):
            near = _near_share(differ[bits], max_bits)
            probes = np.cumsum([comb(len(bits), r) for r in range(max_bits + 1)])
            cost = [0.0, *(n * probes + n * (n - 1) / 2 * near * probes)]
            following = {}
            for used, (spent, chosen) in cheapest.items():
                for units in range(max_bits + 2 - used):
                    option = (spent + cost[units], chosen + ([Part(tuple(bits), units - 1)] if units else []))
                    if used + units not in following or option[0] < following[used + units][0]:
                        following[used + units] = option
            cheapest = following
        if cheapest[max_bits + 1][0] < best_cost:
            best_cost, best_plan = cheapest[max_bits + 1]
    return best_plan


def _verified(buckets: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that connect what is within ``max_bits`` inside each bucket, one per point at most."""
    for batch in buckets:
        lists = batch.column(0)
        values = lists.flatten().to_numpy()
        ends = np.cumsum(lists.value_lengths().to_numpy())
        found = []
        for first, last in zip(np.concatenate([[0], ends[:-1]]), ends):
            members = values[first:last]
            near = np.bitwise_count(members[:, None].view(np.uint64) ^ members[None, :].view(np.uint64)) <= max_bits
            label = np.arange(len(members))
            while True:
                lower = np.where(near, label[None, :], len(members)).min(axis=1)
                if (lower == label).all():
                    break
                label = lower
            moved = label != np.arange(len(members))
            found.append(np.stack([members[moved], members[label[moved]]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _neighbour_links(points: DataFrame, max_bits: int) -> DataFrame:
    """All links among ``points`` through shared neighbours, without comparing pairs.

    Two points within 2r bits both lie within r bits of some value; for an odd
    limit one of them may lie a bit further out.
    """
    radius = max_bits // 2
    whole = tuple(range(BITS))
    balls = [F.struct(F.lit(f).alias("flip"), F.lit(True).alias("inner")) for f in Part(whole, radius).flips()]
    if max_bits % 2:
        balls += [F.struct(F.lit(_signed(sum(1 << b for b in chosen))).alias("flip"), F.lit(False).alias("inner"))
                  for chosen in combinations(whole, radius + 1)]
    met = (points.select("fp", F.explode(F.array(*balls)).alias("step"))
           .groupBy(F.col("fp").bitwiseXOR(F.col("step.flip")).alias("centre"))
           .agg(F.min(F.when(F.col("step.inner"), F.col("fp"))).alias("b"), F.collect_list("fp").alias("members")))
    return (met.where((F.size("members") > 1) & F.col("b").isNotNull())
            .select(F.explode("members").alias("a"), "b").where("a != b"))


def near_links(points: DataFrame, max_bits: int = MAX_BITS, pairwise_limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect all within ``max_bits`` bits."""
    parts = plan_parts(*bit_statistics(points), max_bits)
    probes = None
    for number, part in enumerate(parts):
        keys = F.explode(F.transform(F.array(*map(F.lit, part.flips())),
                                     lambda flip, m=part.mask(): F.col("fp").bitwiseAND(F.lit(m)).bitwiseXOR(flip)))
        probe = points.select("fp", F.lit(number).alias("part"), keys.alias("key"))
        probes = probe if probes is None else probes.unionByName(probe)
    shared = probes.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1")
    placed = probes.join(shared, ["part", "key"])
    buckets = (placed.where(F.col("n") <= pairwise_limit).groupBy("part", "key")
               .agg(F.collect_list("fp").alias("members")).select("members"))
    close = buckets.mapInArrow(lambda batches: _verified(batches, max_bits), "a long, b long")
    crowded = placed.where(F.col("n") > pairwise_limit).select("fp").distinct()
    return close.unionByName(_neighbour_links(crowded, max_bits)).distinct()


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """(doc_id, fp, first) per document; ``first`` has the smallest id of its group and that row's fp."""
    points = prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    member = connected_components(near_links(points, max_bits))
    named = (points.join(member.withColumnRenamed("node", "fp"), "fp", "left")
             .select("fp", "first_doc", F.coalesce("root", "fp").alias("root")))
    firsts = named.groupBy("root").agg(
        F.min(F.struct(F.col("first_doc").isNull().alias("no_id"), F.col("first_doc").alias("doc_id"), "fp")).alias("first"))
    return prints.join(named.join(firsts, "root").select("fp", "first"), "fp").select("doc_id", "fp", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fp, component_id): the smallest id reachable through links, its own included."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, doc_id, text).checkpoint()
    return _grouped(prints, max_bits).select("doc_id", "fp", F.col("first.doc_id").alias("component_id"))


def keep_first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per group, with the smallest ``doc_id`` (null last) and its own columns.

    A row is known by its id and fingerprint, so ids may repeat or be null. Only the
    keys to drop meet the documents, so the join moves no text when they are few; rows
    that share the first key of a group are brought together to leave one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row_id, row_print, found_print = (unused_name(docs.columns, c) for c in ("_id", "_print", "_fp"))
    prints = fingerprints(docs, shingle_words).checkpoint()
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("fp") == F.col("first.fp"))
    keys = (_grouped(prints, max_bits).groupBy(F.col("doc_id").alias(row_id), F.col("fp").alias(row_print))
            .agg(F.max(is_first).alias("kept"), F.count("*").alias("n")).where("not kept or n > 1").checkpoint())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).fill_null(b"")
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, found_print])

    rows = docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(found_print, LongType())]))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(row_id)) & (F.col(found_print) == F.col(row_print))
    single = rows.join(keys.select(row_id, row_print), same, "left_anti").drop(found_print)
    copied = keys.where("kept").select(row_id, row_print)
    if copied.isEmpty():
        return single
    return single.unionByName(rows.join(copied, same, "left_semi").dropDuplicates(["doc_id", found_print]).drop(found_print))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group it belongs to."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

"""Text probability under a byte-level model learned by prediction by partial matching.

The corpus's byte sequences of length ``ORDER`` + 1 are counted into a trie of
contexts. A byte is predicted from the longest known context; when the context
never saw the byte, the model escapes to a shorter one with the chance that
escape estimate D gives, and bytes the longer context did see are excluded there.
What no context knows is uniform over the bytes left.

The trie holds every sequence of the corpus and grows with it, so no task holds it
whole. Its lowest levels, up to three bytes, have a size that the byte values bound;
all tasks share them. The levels above are cut into branches by the last three bytes
of the context, and each branch answers for the sequences that belong to it.
Most text consists of few sequences: the answers for the most frequent ones are
broadcast, up to a fixed number, and only the others meet their branch in a shuffle.
That number decides where an answer comes from, never what it is.

Beside it stands a plain baseline: word frequencies smoothed by one. Counts of
frequent words are broadcast, again up to a fixed number; all other words
meet their counts in a join.

A text is the sequence of its words (A-Z in lower case) and an end mark.

Defined cases: a null or empty text is the end mark alone; repeated rows are scored
one by one; a null id belongs to the training rows; extra columns are ignored;
with nothing to learn from, every byte is uniform.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockgap.llm.tables import held_out, read_table
from stockgap.llm.text_arrays import RangeHashes, blocks, byte_class, mix, spans, sum_by_text
from stockgap.session import ensure_checkpoint_dir

ORDER = 5
# Context bytes that name a branch of the trie; the levels below are shared.
BRANCH = 3
FREQUENT_SEQUENCES = 1_000_000
FREQUENT_WORDS = 1_000_000
END = b"\n"
SYMBOLS = 256
# What each different byte seen after a context gives up for the unseen ones.
ESCAPED = 0.5
WORD, SEQUENCE = 0, 1
IN_WORD = ~byte_class(b" \n")
END_HASH = np.uint64(1)
# Distinct keys a task gathers before it passes their counts on.
HELD_KEYS = 1_000_000
# Rows of whole branches that a task answers at once.
BRANCH_ROWS = 200_000


def token_stream(block) -> tuple[np.ndarray, np.ndarray]:
    """Texts as words and single blanks, closed by an end mark and led in by ``ORDER`` marks."""
    raw = block.data.tobytes().lower()
    lead = END * ORDER
    parts = [lead + b" ".join(raw[a:b].split()) + END
             for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to predict, packed behind its context, and where each text's bytes begin."""
    code = np.zeros(len(data), dtype=np.uint64)
    for k in range(ORDER + 1):
        code[k:] |= data[:len(data) - k].astype(np.uint64) << np.uint64(8 * k)
    real = np.ones(len(data), dtype=bool)
    for k in range(ORDER):
        real[offsets[:-1] + k] = False
    return code[real], offsets - ORDER * np.arange(len(offsets))


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = spans(data, offsets, IN_WORD)
    return RangeHashes(data)(words.start, words.end), words.of_text


class _Tally:
    """Counts of 64-bit keys with bounded memory."""

    def __init__(self, kind: int):
        self.kind, self.keys, self.counts, self.size = kind, [], [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, n = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(n)
        self.size += len(found)
        if self.size > HELD_KEYS:
            self._merge()
            if self.size > HELD_KEYS // 2:
                yield from self.flush()

    def _merge(self) -> None:
        if self.keys:
            keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            self.keys, self.counts, self.size = [keys[first]], [np.add.reduceat(counts, first)], len(first)

    def flush(self) -> Iterator[pa.RecordBatch]:
        self._merge()
        for keys, counts in zip(self.keys, self.counts):
            for a in range(0, len(keys), 1 << 16):
                part = keys[a:a + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), self.kind, np.int32)), pa.array(part.view(np.int64)),
                     pa.array(counts[a:a + (1 << 16)])], ["kind", "key", "n"])
        self.keys, self.counts, self.size = [], [], 0


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word and each byte sequence occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequences = _Tally(WORD), _Tally(SEQUENCE)
        for block in blocks(batches):
            data, offsets = token_stream(block)
            yield from words.add(_word_hashes(data, offsets)[0])
            yield from words.add(np.full(len(offsets) - 1, END_HASH))
            yield from sequences.add(_sequences(data, offsets)[0])
        yield from words.flush()
        yield from sequences.flush()

    return docs.select("text").mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, limit: int) -> Column:
    """Condition on ``n`` that holds for at most ``limit`` rows, the most frequent ones."""
    step = F.floor(F.log2("n") * 8)
    lowest, total = 1 << 10, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > limit:
            break
        lowest = row["step"]
    return step >= lowest


def _sorted_arrays(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and the values beside them."""
    table = rows.toArrow()
    keys = table.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table.column(1).to_numpy()[order]


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def _low_bytes(n: int) -> np.uint64:
    return np.uint64((1 << (8 * n)) - 1)


@dataclass(frozen=True)
class Level:
    """Contexts of one length with what followed them."""

    pairs: np.ndarray      # context and byte, packed and sorted
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray      # occurrences of each context
    kinds: np.ndarray      # different bytes seen after it
    excluded: np.ndarray   # occurrences of those bytes after the context one shorter


class PartialMatching:
    """The context trie, one sorted level per context length.

    ``lower`` holds ready levels, from the empty context on; the others are built
    from ``sequences``.
    """

    def __init__(self, sequences: np.ndarray, counts: np.ndarray, lower: tuple[Level, ...] = (), order: int = ORDER):
        self.levels = list(lower)
        for length in range(len(lower), order + 1):
            pairs, group = np.unique(sequences & _low_bytes(length + 1), return_inverse=True)
            n = np.bincount(group, counts, len(pairs))
            contexts, of_pair = np.unique(pairs >> np.uint64(8), return_inverse=True)
            shorter = np.zeros(len(pairs))
            if length and len(pairs):
                below = self.levels[-1]
                shorter = below.counts[_find(below.pairs, pairs & _low_bytes(length))]
            self.levels.append(Level(pairs, n, contexts, np.bincount(of_pair, n, len(contexts)),
                                     np.bincount(of_pair, minlength=len(contexts)).astype(float),
                                     np.bincount(of_pair, shorter, len(contexts))))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each packed byte after its context.

        From the longest context down: predict, or escape and exclude.
        """
        value = np.zeros(len(codes))
        left = np.arange(len(codes))
        gone, gone_kinds = np.zeros(len(codes)), np.zeros(len(codes))
        for order in range(len(self.levels) - 1, -1, -1):
            level = self.levels[order]
            context = _find(level.contexts, (codes[left] >> np.uint64(8)) & _low_bytes(order))
            seen = context >= 0
            here, context = left[seen], context[seen]
            kinds = level.kinds[context] - gone_kinds[here]
            whole = level.total[context] - gone[here]
            pair = _find(level.pairs, codes[here] & _low_bytes(order + 1))
            hit = pair >= 0
            value[here[hit]] += np.log10((level.counts[pair[hit]] - ESCAPED) / whole[hit])
            escape = ~hit & (kinds > 0)
            value[here[escape]] += np.log10(ESCAPED * kinds[escape] / whole[escape])
            gone[here], gone_kinds[here] = level.excluded[context], level.kinds[context]
            done = np.zeros(len(codes), dtype=bool)
            done[here[hit]] = True
            left = left[~done[left]]
        value[left] -= np.log10(SYMBOLS - gone_kinds[left])
        return value


class Answers:
    """Ready log10 probabilities of frequent sequences, in a hash table with one place a slot."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        slots = 1 << max(int(2 * len(keys)).bit_length(), 4)
        self.mask = np.uint64(slots - 1)
        self.slot_key = np.full(slots, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.slot_value = np.zeros(slots)
        slot = mix(keys) & self.mask
        self.slot_key[slot] = keys
        # Where keys met in one slot, the value must be that of the key that stayed.
        stayed = self.slot_key[slot] == keys
        self.slot_value[slot[stayed]] = values[stayed]

    def __call__(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each sequence, zero where it is not held, and whether it is held."""
        slot = mix(codes) & self.mask
        value, held = self.slot_value[slot], self.slot_key[slot] == codes
        other = np.flatnonzero(~held)
        at = _find(self.keys, codes[other])
        held[other] = at >= 0
        value[other] = np.where(at >= 0, self.values[at], 0.0) if len(self.values) else 0.0
        return value, held


def _answer_branches(batches: Iterator[pa.RecordBatch], lower: tuple[Level, ...]) -> Iterator[pa.RecordBatch]:
    """Reads (branch, key, n) in order of branches; rows without ``n`` are asked for, the others are the trie.

    A branch fixes three of a sequence's bytes, so the bytes left bound its size.
    """
    held, size = [], 0

    def answer(rows: np.ndarray) -> pa.RecordBatch:
        asked = rows[2] == 0
        known, keys = rows[:, ~asked], rows[1, asked]
        model = PartialMatching(known[1].view(np.uint64), known[2], lower)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(model.log10(keys.view(np.uint64)))], ["key", "value"])

    for batch in batches:
        held.append(np.stack([batch.column(i).to_numpy() for i in range(3)]))
        size += batch.num_rows
        if size >= BRANCH_ROWS and held[-1][0, -1] != held[0][0, 0]:
            rows = np.concatenate(held, axis=1)
            whole = int(np.searchsorted(rows[0], rows[0, -1]))
            yield answer(rows[:, :whole])
            held, size = [rows[:, whole:]], rows.shape[1] - whole
    if held:
        yield answer(np.concatenate(held, axis=1))


def sequence_answers(asked: DataFrame, sequences: DataFrame) -> DataFrame:
    """(key, value): the log10 probability of each different ``key`` in ``asked``, from the whole trie."""
    shortest = F.col("key").bitwiseAND((1 << 8 * BRANCH) - 1)
    low = _sorted_arrays(sequences.groupBy(shortest.alias("key")).agg(F.sum("n").alias("n")))
    shared = asked.sparkSession.sparkContext.broadcast(tuple(PartialMatching(*low, order=BRANCH - 1).levels))
    branch = F.shiftright("key", 8).bitwiseAND((1 << 8 * BRANCH) - 1)
    rows = asked.select("key").distinct().withColumn("n", F.lit(0).cast("long")).unionByName(sequences.select("key", "n"))
    return (rows.select(branch.alias("branch"), "key", "n").repartition("branch").sortWithinPartitions("branch")
            .mapInArrow(lambda batches: _answer_branches(batches, shared.value), "key long, value double"))


def score(docs: DataFrame, counts: DataFrame, frequent_sequences: int = FREQUENT_SEQUENCES,
          frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` (doc_id, held_out, text) with the model's and the baseline's log10 probability."""
    spark = docs.sparkSession
    known, sequences = counts.where(F.col("kind") == WORD), counts.where(F.col("kind") == SEQUENCE)
    size = known.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    tokens, norm = size["tokens"], float(np.log10(size["tokens"] + size["distinct"] + 1))
    # A sequence that was seen is predicted by its longest context alone.
    after_context = Window.partitionBy(F.shiftright("key", 8))
    seen = sequences.select("key", "n", F.log10((F.col("n") - ESCAPED) / F.sum("n").over(after_context)).alias("value"))
    often = spark.sparkContext.broadcast(
        Answers(*_sorted_arrays(seen.where(frequent(sequences, frequent_sequences)).select("key", "value"))))
    common = frequent(known, frequent_words)
    word_logs = known.select("kind", "key", "n", F.log10(F.col("n") + 1.0).alias("value"))
    shared_words = spark.sparkContext.broadcast(_sorted_arrays(word_logs.where(common).select("key", "value")))

    def lists(keys: np.ndarray, absent: np.ndarray, of_text: np.ndarray) -> pa.Array:
        return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(absent)])[of_text],
                                             keys[absent].view(np.int64)).cast(pa.list_(pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        words, log_count = shared_words.value
        for block in blocks(batches):
            data, offsets = token_stream(block)
            codes, begins = _sequences(data, offsets)
            chances, held = often.value(codes)
            hashes, of_text = _word_hashes(data, offsets)
            hashes = np.insert(hashes, of_text[1:], END_HASH)
            of_text = of_text + np.arange(len(of_text))
            different, back = np.unique(hashes, return_inverse=True)
            at = _find(words, different)[back]
            found = at >= 0
            logs = np.where(found, log_count[at] if len(log_count) else 0.0, 0.0)
            n = block.rows.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(n)), block.rows.column("doc_id"), block.rows.column("held_out"),
                 pa.array(np.diff(of_text)), pa.array(sum_by_text(found.astype(np.int64), of_text).astype(np.int64)),
                 pa.array(sum_by_text(logs, of_text)), pa.array(sum_by_text(chances, begins)),
                 lists(hashes, ~found, of_text), lists(codes, ~held, begins)],
                ["row", "doc_id", "held_out", "n_tokens", "n_frequent", "frequent", "score", "rare_words", "rare_sequences"])
            row += n

    ensure_checkpoint_dir(spark)
    scored = docs.select("doc_id", "held_out", "text").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent double, score double, "
             "rare_words array<long>, rare_sequences array<long>").checkpoint()
    rare_words = scored.select("row", F.lit(WORD).alias("kind"), F.explode("rare_words").alias("key"))
    rare_sequences = scored.select("row", F.lit(SEQUENCE).alias("kind"), F.explode("rare_sequences").alias("key"))
    answers = word_logs.where(~common).select("kind", "key", "value").unionByName(
        sequence_answers(rare_sequences, sequences).select(F.lit(SEQUENCE).alias("kind"), "key", "value"))
    is_word = F.col("kind") == WORD
    rest = (rare_words.unionByName(rare_sequences).join(answers, ["kind", "key"]).groupBy("row")
            .agg(F.count_if(is_word).alias("n_rare"), F.sum(F.when(is_word, F.col("value"))).alias("rare_logs"),
                 F.sum(F.when(~is_word, F.col("value"))).alias("rare_score")))
    return scored.drop("rare_words", "rare_sequences").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out("doc_id", 7, 2).alias("held_out"), "text")
    ensure_checkpoint_dir(spark)
    return score(docs, corpus_counts(docs.where("not held_out")).checkpoint())

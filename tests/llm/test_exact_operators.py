"""Operators with one right answer, compared with brute force on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stockgap.llm import line_dedup, quality_rules, repeated_bytes, simhash_dedup
from stockgap.llm.components import connected_components

WORDS = "the of harbour lantern and copper is quartz to meadow violin été Ñandú ### 12% <b>".split()
SHARED = "This made-up licence line stands in many of the documents of this test."


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with copies, shared lines, nulls, empty and long texts."""
    rng = np.random.default_rng(5)
    texts = [None, "", " \t\n ", "one", "one two three one two three", SHARED, "\n".join([SHARED] * 3)]
    for size in (5, 60, 200, 3000):
        for _ in range(4):
            words = rng.choice(WORDS, size)
            texts.append("".join(w + rng.choice([" ", " ", "  ", "\n"]) for w in words))
    texts += [texts[-1], texts[-5][:400] + " changed " + texts[-5][420:], SHARED + "\n" + texts[8], "x\n  " + SHARED.upper() + " \ny"]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows],
                                 "doc_id long, text string, line_dedup string, failed int").repartition(3)


def test_quality_measurements(docs, rows):
    got = {r["doc_id"]: r for r in quality_rules.rule_ledger(docs).collect()}
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {p for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for p in (k, k + 1, k + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_symbols"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_policy_keeps_columns_and_ablation_adds_up(docs):
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    ledger = quality_rules.rule_ledger(docs)
    policy = quality_rules.POLICIES[2]
    assert kept.count() == ledger.where(quality_rules.passes(policy)).count()
    for row in quality_rules.policy_ablation(ledger, policy).collect():
        without = tuple(r for r in policy if r != row["rule"])
        assert row["n_rejected_alone"] == ledger.where(quality_rules.passes(without)).count() - kept.count()


def test_common_lines(docs, rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    got = {r["doc_id"]: r for r in line_dedup.drop_common_lines(docs, min_documents=3).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 40 and len(held[key(x)]) >= 3 and i != max(held[key(x)]))]
        assert (got[i]["text"] or "") == "\n".join(kept)
        assert (got[i]["line_dedup"]["n_lines"], got[i]["line_dedup"]["n_dropped"]) == (len(lines), len(lines) - len(kept))


def test_repeated_strings(docs, rows):
    got = {r["doc_id"]: r for r in repeated_bytes.remove_repeats(docs).collect()}
    seen = set()
    for i, text in rows:
        body = (text or "").encode()
        gone = np.zeros(len(body), dtype=bool)
        for at in range(len(body) - 99):
            if body[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(body[at:at + 100])
        assert got[i]["kept"] == bytes(np.frombuffer(body, np.uint8)[~gone])
        assert got[i]["n_removed"] == gone.sum()
        assert got[i]["n_spans"] == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)


def _groups(values, max_bits):
    """Components by comparing all pairs."""
    values, group = np.array(sorted(values), dtype=np.int64), None
    near = np.bitwise_count(values[:, None].view(np.uint64) ^ values[None, :].view(np.uint64)) <= max_bits
    group = np.arange(len(values))
    while True:
        lower = np.where(near, group[None, :], len(values)).min(axis=1)
        if (lower == group).all():
            return {int(v): int(values[g]) for v, g in zip(values, group)}
        group = lower


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("pairwise_limit", [4, 128])
def test_near_links_connect_what_brute_force_connects(spark, max_bits, pairwise_limit):
    rng = np.random.default_rng(max_bits)
    values = set()
    for base in rng.integers(0, 1 << 62, 4).tolist():
        for _ in range(120):
            value = base
            for bit in rng.choice(62, rng.integers(0, 4), replace=False).tolist():
                value ^= 1 << bit
            values.add(value)
    expected = _groups(values, max_bits)
    points = spark.createDataFrame([(v,) for v in values], "fp long")
    root = {r["node"]: r["root"] for r in connected_components(simhash_dedup.near_links(points, max_bits, pairwise_limit)).collect()}
    assert {v: root.get(v, v) for v in values} == expected


def test_fingerprints_and_groups(docs, rows):
    got = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(docs).collect()}
    prints = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        prints[i] = value - (1 << 64) if value >= 1 << 63 else value
        assert got[i]["fp"] == prints[i]
    root = _groups(set(prints.values()), 2)
    for i in prints:
        assert got[i]["component_id"] == min(j for j in prints if root[prints[j]] == root[prints[i]])
    assert simhash_dedup.keep_first_of_groups(docs).count() == len({g["component_id"] for g in got.values()})


def test_one_row_stays_of_copies_under_one_id_or_none(spark):
    first, second, third = (" ".join(WORDS[k:k + 5]) for k in (0, 5, 9))
    made = [(1, first), (1, first), (2, first), (None, first), (None, second), (None, second), (1, third)]
    docs = spark.createDataFrame([(*row, "a", 7, "b") for row in made],
                                 "doc_id long, text string, _fp string, _id int, _print string").repartition(3)
    kept = simhash_dedup.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter((*row, "a", 7, "b") for row in [(1, first), (None, second), (1, third)])


def test_empty_tables(docs):
    none = docs.where(F.lit(False))
    assert quality_rules.rule_ledger(none).count() == 0
    assert line_dedup.drop_common_lines(none).count() == 0
    assert repeated_bytes.remove_repeats(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0

"""Fill-in-the-middle, secret scan and conversation repair against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockgap.llm import conversation_repair, fill_in_middle, secret_scan

BLANK = "\x20\x09\x0a\x0b\x0c\x0d"


def test_rank_index_is_exact_and_bounded():
    rng = np.random.default_rng(3)
    steps = np.concatenate([rng.integers(1, 9, 50_000), [100_000], rng.integers(1, 3, 20_000), [5_000] * 40, np.ones(9_000)])
    offsets = np.cumsum(steps).astype(np.int64)
    index = fill_in_middle.BoundaryIndex(offsets)
    rank = np.arange(len(offsets))
    assert (index.offset(rank) == offsets).all()
    assert np.abs(index.predict(rank) - offsets).max() <= 127
    assert len(index.first) < 400
    assert len(fill_in_middle.BoundaryIndex(offsets[:0]).first) == 0


def plain_infill(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    cut = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, cut[0]), (cut[0], cut[1]), (cut[1], None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    rng = random.Random(4)
    texts = [None, "", "a", "é", "\n", "<P", "x <M> y", "> P> S>", "ab" * 700_000] + [
        "".join(rng.choice(["word", "Zeile", "é", "漢字", "😀", " ", "\n", "<", "P>", "7", "\x00"]) for _ in range(rng.randint(1, 400)))
        for _ in range(200)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash"), (9, texts[9], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = fill_in_middle.fill_in_middle(docs).withColumn("original", fill_in_middle.original_text())
    assert sorted(map(repr, (tuple(r)[:6] for r in got.collect()))) == sorted(
        repr((i, *plain_infill(i, t))) for i, t, _ in rows)
    assert {(r["doc_id"], r["original"]) for r in got.collect()} == {(i, t or "") for i, t, _ in rows}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], secret_scan.VOCABULARY_FILE)


def test_known_shapes_of_secrets(spark, vocabulary):
    # Every credential here is made up for this test.
    texts = ['é PASSWORD = "hunter2-hunter2" end', "api-key: abcdefgh, api_key:abcdefgh apikey=short", "token=secret=abcdefgh",
             "paſſword=abcdefgh", "xAKIA" + "Z9" * 6 + " AKIA123", "0" * 31 + " " + "ab12" * 8, None, "", "token" + " " * 9 + ":abcdefghi\n"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r[0]: [tuple(s) for s in r[1]] for r in secret_scan.find_secrets(docs, vocabulary).collect()}
    assert got == {0: [("assign", 2, 29)], 1: [("assign", 19, 35)], 2: [("assign", 0, 21)], 3: [], 4: [("access", 1, 17)],
                   5: [("hex", 32, 64)], 6: [], 7: [], 8: [("assign", 0, 24)]}


def test_random_strings_are_told_from_names_and_digests(spark, vocabulary):
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # A string of letters alone counts as a name, so each key gets a digit inside.
    made_up_keys = ["".join(rng.choices(letters, k=n)) + "7q" for n in (24, 32, 40, 5000) for _ in range(25)]
    harmless = ["Donaudampfschifffahrtsgesellschaft", "getElementByIdAndClassName", "MAX_BUFFER_SIZE_IN_BYTES", "2021-01-01/2022-12-31",
                "123E4567-E89B-12D3-A456-426614174000", "D41D8CD98F00B204E9800998ECF8427E", "978-3-16-148410-0-978-3", "docs/guide/chapter12/section",
                "=" * 80, "-" * 80, "word " * 50]
    docs = spark.createDataFrame([(i, f"see ({t})") for i, t in enumerate(made_up_keys + harmless)], "doc_id long, text string")
    found = {r[0]: [tuple(s) for s in r[1]] for r in secret_scan.find_secrets(docs, vocabulary).collect()}
    caught = [i for i, key in enumerate(made_up_keys) if found[i] == [("random", 5, 5 + len(key))]]
    assert len(caught) >= 99
    assert not any(found[len(made_up_keys) + k] for k in range(len(harmless)))


def test_secrets_of_a_table(spark, tmp_path):
    # The key is made up for this test.
    rows = [(1, "token: a1b2c3d4 " + "ab12" * 8), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in secret_scan.document_secrets(spark, str(tmp_path)).collect())
    spans = "assign:0:15,hex:16:48"
    assert got == [(1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 0),
                   (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0)]


def plain_repair(turns):
    """Faults and the cheapest, then smallest, edits by trying all of them."""
    faults, seen = [], set()
    for _, role, text in turns:
        core = text.rstrip(BLANK)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))

    legal = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}

    @lru_cache(None)
    def best(i, last, inserts):
        ways = []
        if i == len(turns) and last in ("", "a"):
            ways.append((0, "", ()))

        def way(cost, edit, line, *state):
            rest = best(*state)
            ways.append((cost + rest[0], edit + rest[1], line + rest[2]))

        for role in ("user", "assistant"):
            if (last, role[0]) in legal:
                if inserts < 2:
                    way(3, "I", (f"{role}:",), i, role[0], inserts + 1)
                if i < len(turns) and faults[i] not in ("blank", "duplicate"):
                    way(3 + 3 * bool(faults[i]), "R", (f"{role}:{turns[i][2]}",), i + 1, role[0], 0)
        if i < len(turns):
            way(4, "D", (), i + 1, last, 0)
            if faults[i] not in ("blank", "duplicate") and (last, turns[i][1][:1]) in legal:
                way(3 * bool(faults[i]), "K", (f"{turns[i][1]}:{turns[i][2]}",), i + 1, turns[i][1][0], 0)
        return min(ways, default=(10 ** 9, "", ()))

    cost, audit, lines = best(0, "", 0)
    known = sorted({t for t, _, _ in turns if t is not None})
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (known[-1] - known[0] + 1 - len(known) if known else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversation_repair(spark):
    # Made-up chat turns.
    rng = random.Random(6)
    rows, expected = [], {}
    for conv in [None, *range(2 ** 60, 2 ** 60 + 400)]:
        turns = []
        for k in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            turns.append((rng.choice([None, k, k, k, k + 3]), role, rng.choice(["Yes.", "No!\n", "Why? ", "and then", "", " \t", None, f"Line {k}."])))
        rows += [(conv, *t, "clash") for t in turns]
        clean = [(t, r or "", x or "") for t, r, x in turns]
        expected[conv] = plain_repair(sorted(clean, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])))
    shown = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(5)
    assert {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(shown).collect()} == expected
    kept = {}
    for r in conversation_repair.repaired_turns(shown).orderBy("conv_id", "position").collect():
        kept.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for conv, found in expected.items():
        assert hashlib.sha256("\n".join(kept.get(conv, [])).encode()).hexdigest() == found[-1]
    lost = conversation_repair.repair_report(shown, lost=F.lit(True))
    assert {tuple(r)[1:] for r in lost.collect()} == {(0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert conversation_repair.repair_report(shown.limit(0)).count() == 0


def test_a_giant_conversation_spills(spark):
    n = 300_000
    rows = spark.range(n).select(F.lit("all").alias("conv_id"), F.col("id").alias("turn"),
                                 F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                 F.concat(F.lit("Made-up turn "), F.col("id"), F.lit(".")).alias("text"))
    row, = conversation_repair.repair_report(rows.where("id != 5")).collect()
    digest = hashlib.sha256("\n".join(f"{'ua'[k % 2] == 'u' and 'user' or 'assistant'}:" + (f"Made-up turn {k}." if k != 5 else "")
                                      for k in range(n)).encode()).hexdigest()
    assert (row["gaps"], row["illegal"], row["cost"], row["audit"]) == (1, 1, 3, "K" * 5 + "I" + "K" * (n - 6))
    assert row["repaired_sha256"] == digest

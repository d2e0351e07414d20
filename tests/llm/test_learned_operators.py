"""Packing, search and models: round trips, planted cases and held-out accuracy on made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockgap.llm import decontamination, language_id, language_model, packing, quality_classifier
from stockgap.llm.word_tokens import word_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
ENGLISH = "the harbour lantern glows while seven quiet boats drift past the old stone bridge toward morning".split()
GERMAN = "der alte Hafen leuchtet während sieben stille Boote an der steinernen Brücke vorbei treiben".split()


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents in two languages; every seventh holds a made-up insult."""
    rng = random.Random(2)
    made = []
    for i in range(400):
        words, lang = (ENGLISH, "en") if i % 2 else (GERMAN, "de")
        text = sentence(rng, words, 60)
        if i % 7 == 0:
            text = text.replace(" ", " dunderhead ", 2)
        if i % 5 == 0:
            text = " ".join(w + "###" for w in text.split())
        made.append((i, text, lang, int(i % 5 != 0), int(i % 7 == 0)))
    made += [(400, None, "en", None, None), (401, "", None, None, None), (402, "12 34 !", "de", None, None)]
    return spark.createDataFrame(made, "doc_id long, text string, lang string, quality int, toxic int").repartition(3)


def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    pieces = packing.pack(docs, TOKENIZER, capacity=64, group_sequences=16).collect()
    ids, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        found = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(found) == p["length"] and p["start"] == len(ids.get(p["doc_id"], []))
        ids.setdefault(p["doc_id"], []).extend(found)
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert ids == {i: tokenizer.encode(t, add_special_tokens=False).ids + [packing.END_ID] for i, t in texts.items()}
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64


def test_differencing_is_nearly_even():
    lengths = np.random.default_rng(1).integers(1, 4000, 900)
    part = packing.difference(lengths, 100)
    sums = np.bincount(part, weights=lengths, minlength=100)
    assert sums.max() - sums.min() < 0.05 * sums.mean()


def test_edited_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(4)
    long_words = ["".join(rng.choice(["ka", "lo", "mir", "ten", "su", "ra"]) for _ in range(4)) for _ in range(400)]
    items = [(f"q{i}", sentence(rng, long_words, 25)) for i in range(20)] + [("none", None), ("short", "word")]
    made = []
    for i, (_, item) in enumerate(items[:20]):
        letters = list(item)
        for _ in range(i % 3 * 4):
            letters[rng.randrange(len(letters))] = "z"
        made.append((i, sentence(rng, ENGLISH, 40) + "\n" + "".join(letters).upper() + " " + sentence(rng, ENGLISH, 40)))
    made += [(100 + i, sentence(rng, long_words, 80)) for i in range(20)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, f"q{i}") for i in range(20)}
    kept = decontamination.drop_leaking_documents(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 22
    assert decontamination.find_leaks(docs, benchmark.where(F.lit(False))).count() == 0


def edited(rng, text, n):
    """The text with ``n`` letters changed, lost or added at random."""
    letters = list(text)
    for _ in range(n):
        at = rng.randrange(len(letters))
        letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "q"])
    return "".join(letters)


def leaks(texts, items):
    """(text, item) pairs found among plain strings."""
    block = decontamination.index_items(list(enumerate(items)))
    return set(decontamination.matches(pa.record_batch({"text": texts}), block, "text", 0.8))


def test_copies_without_an_intact_word_pair_are_found():
    rng = random.Random(6)
    item = sentence(rng, [w for w in ENGLISH if len(w) > 4], 15)
    changed = " ".join("#" + w[1:] if i % 2 else w for i, w in enumerate(item.split()))
    chinese = "\u6e2f\u53e3\u7684\u706f\u5149\u7167\u4eae\u4e86\u4e03\u8258\u5b89\u9759\u7684\u5c0f\u8239"
    items = [item, chinese, "stone lantern"]
    assert all(map(decontamination.is_evidence, items)) and not decontamination.is_evidence("lantern")
    texts = ["1 2 3 " + changed + " 4 5 6", "\u6211\u8bf4" + chinese + "\u3002", "an old stone lantern", "nothing of the kind"]
    assert leaks(texts, items) == {(0, 0), (1, 1), (2, 2)}


def test_a_large_benchmark_loses_no_copy_with_a_fifth_of_its_letters_edited():
    rng = random.Random(7)
    parts = ["ka", "lo", "mir", "ten", "su", "ra", "ve", "dol"]
    common = ["".join(rng.choice(parts) for _ in range(3)) for _ in range(150)]
    items = [sentence(rng, common, 20) for _ in range(5000)]
    texts = ["1 2 3 " + edited(rng, items[i], len(items[i]) // 5) + " 4 5 6" for i in range(100)]
    assert len(leaks(texts, items) & {(i, i) for i in range(100)}) >= 99


def test_blanks_of_any_width_count_as_one_space():
    item = sentence(random.Random(8), ENGLISH, 20)
    assert leaks(["1 2 3\n" + item.replace(" ", "\n" + 12 * " ") + "\n4 5 6", " \n\t ", None], [item]) == {(0, 0)}


def test_edit_distance():
    assert decontamination.edit_distance_within(b"lantern", b"a lantern glows") == 0
    assert decontamination.edit_distance_within(b"lantern", b"a lntarn glows") == 2
    assert decontamination.edit_distance_within(b"abc", b"") == 3


def test_languages(docs):
    model = language_id.train(docs.where("doc_id % 3 != 0"))
    got = {r["doc_id"]: r for r in language_id.predict(docs, model, ["doc_id", "lang"]).collect()}
    assert all(got[i]["lang_pred"] == got[i]["lang"] for i in range(400))
    assert [got[i]["lang_pred"] for i in (400, 401, 402)] == ["und"] * 3
    untaught = language_id.train(docs.where(F.lit(False)))
    assert {r["lang_pred"] for r in language_id.predict(docs, untaught, ["doc_id"]).collect()} == {"und"}


def test_language_scores_match_plain_counting(spark):
    # Short texts, so that no two of their n-grams share a bucket.
    taught = [("北京今天下雨", "zh"), ("今天的北京", "zh"), ("東京は今日雨", "ja"), ("Дождь идёт", "ru"), ("ДА дождь", "ru"), (None, "ja")]
    asked = ["今天雨", "は雨", "дождь A", "雨", "Ж", "😀今日は😀", "今天雨" * 3, "AbC"]

    def grams(text):
        text = "".join(c.lower() if c.isascii() else c for c in text)
        return Counter(text[i:i + n] for n in language_id.ORDERS for i in range(len(text) - n + 1))

    buckets = 1 << 20
    counts, texts = defaultdict(Counter), Counter()
    for text, lang in taught:
        if text:
            counts[lang] += grams(text)
            texts[lang] += 1
    expected = []
    for text in asked:
        weight = {lang: math.log(texts[lang] / texts.total()) + sum(
            n * math.log((seen[gram] + 1) / (seen.total() + buckets)) for gram, n in grams(text).items()) for lang, seen in counts.items()}
        best = max(sorted(weight), key=weight.get)
        expected.append((best, 1 / sum(math.exp(w - weight[best]) for w in weight.values())))

    model = language_id.train(spark.createDataFrame(taught, "text string, lang string"), buckets=buckets)
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string").coalesce(1)
    got = language_id.predict(rows, model, ["doc_id"]).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == [lang for lang, _ in expected]
    assert [r["score"] for r in got] == pytest.approx([score for _, score in expected], rel=1e-4)


def test_quality_shows_in_whole_words(spark):
    # Made-up words: both kinds end alike, so only the whole word tells them apart.
    rng = random.Random(9)
    good, bad = ([a + b + "ening" for a in starts for b in "aeiou"] for starts in (["m", "n", "l", "r", "w"], ["k", "t", "p", "g", "d"]))
    rows = [(i, sentence(rng, good if i % 2 else bad, 40), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(3)
    labels = docs.select("doc_id", "quality").where("doc_id % 4 < 2")
    vectors = quality_classifier.word_vectors(docs)
    net = quality_classifier.fit_network(*quality_classifier.features(
        quality_classifier.labelled_sample(docs, labels, "quality", 1000), vectors))
    scored = quality_classifier.score(docs.where("doc_id % 4 > 1"), vectors, net, ["quality"]).collect()
    assert np.mean([(r["score"] > 0.5) == r["quality"] for r in scored]) > 0.97


def test_token_ids_of_every_script():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokens = word_tokens(Tokenizer.to_str(tokenizer))
    rng = random.Random(12)
    # Letters of many scripts, and the capital dotted I before signs.
    signs = list(".,!?;:#*$%&'-\u0307\u0301 \n  ") + ["\u0130", "\u0130.", "\u0131", "\u03a3", "\u00df", "\u1e9e", "7", "\u0663"]
    starts = [0x41, 0x61, 0xC0, 0x100, 0x370, 0x400, 0x530, 0x5D0, 0x620, 0x905, 0xE01, 0x10A0, 0x13A0, 0x3041, 0x4E00, 0xAC00, 0xFF21, 0x1F600]
    for _ in range(3000):
        text = "".join(rng.choice(signs) if rng.random() < 0.35 else chr(rng.choice(starts) + rng.randrange(26)) for _ in range(25))
        assert np.frombuffer(tokens.text(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_partial_matching_is_a_distribution_and_counts_match(docs):
    rng = np.random.default_rng(0)
    letters = rng.integers(97, 101, (2000, language_model.ORDER + 1)).astype(np.uint64)
    codes = sum(letters[:, k] << np.uint64(8 * k) for k in range(letters.shape[1]))
    model = language_model.PartialMatching(*np.unique(codes, return_counts=True))
    for context in [*(codes[:4] >> np.uint64(8)), np.uint64(5)]:
        each = model.log10((context << np.uint64(8)) + np.arange(256, dtype=np.uint64))
        assert math.isclose((10 ** each).sum(), 1, rel_tol=1e-5)

    texts = docs.select("doc_id", (F.col("doc_id") % 4 == 0).alias("held_out"), "text")
    language_model.ensure_checkpoint_dir(docs.sparkSession)
    counts = language_model.corpus_counts(texts.where("not held_out")).checkpoint()
    known = {}
    every = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b"\n"] for r in texts.collect()}
    for i, words in every.items():
        for w in words if i % 4 else []:
            known[w] = known.get(w, 0) + 1
    norm = math.log10(sum(known.values()) + len(known) + 1)
    for row in language_model.score(texts, counts, frequent_words=5).collect():
        words = every[row["doc_id"]]
        assert row["n_tokens"] == len(words) and row["n_known"] == sum(w in known for w in words)
        assert math.isclose(row["base_score"], sum(math.log10(known.get(w, 0) + 1) - norm for w in words), rel_tol=1e-9)


def test_every_sequence_answers_as_the_whole_trie_does(docs):
    """The share of sequences that is broadcast must not change a score."""
    texts = docs.select("doc_id", (F.col("doc_id") % 4 == 0).alias("held_out"), "text").unionByName(
        docs.sparkSession.createDataFrame([(900, True, "quite n\u00e4w words, a\u0142l unseen"), (901, True, "lanternglows brid")],
                                          "doc_id long, held_out boolean, text string"))
    language_model.ensure_checkpoint_dir(docs.sparkSession)
    counts = language_model.corpus_counts(texts.where("not held_out")).checkpoint()
    trie = language_model._sorted_arrays(counts.where(F.col("kind") == language_model.SEQUENCE).select("key", "n"))
    model = language_model.PartialMatching(*trie)
    expected = {}
    for row in texts.collect():
        data = b"\n" * language_model.ORDER + b" ".join((row["text"] or "").encode().lower().split()) + b"\n"
        codes = [int.from_bytes(data[i:i + language_model.ORDER + 1], "big") for i in range(len(data) - language_model.ORDER)]
        expected[row["doc_id"]] = model.log10(np.array(codes, dtype=np.uint64)).sum()
    for broadcast in (0, 50, 1_000_000):
        found = language_model.score(texts, counts, frequent_sequences=broadcast).collect()
        assert len(found) == len(expected)
        assert all(math.isclose(r["score"], expected[r["doc_id"]], rel_tol=1e-9) for r in found)
    untaught = language_model.score(texts, counts.where(F.lit(False))).where("doc_id = 401").first()
    assert math.isclose(untaught["score"], -math.log10(256)) and untaught["n_known"] == 0

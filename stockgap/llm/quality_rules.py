"""Rule-based document quality: one ledger of measurements and failure bits, many policies.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule, so changing a policy, comparing two versions or asking
what a single rule costs never reads the texts again.

Everything is built-in column expressions; texts never leave the JVM and no row
is shuffled to build the ledger or apply a policy.

Defined cases: a null text counts as empty (no words); extra columns are ignored;
repeated rows are judged one by one; an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.llm.tables import BLANK_CLASS, read_table, whole_text


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; true means the document fails."""

    name: str
    fails: Callable[[], Column]


# The order fixes each rule's bit, so append new rules and never reorder.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_windows", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("shouting", lambda: 10 * F.col("n_capitals") > 4 * F.col("word_chars")),
    Rule("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule("long_words", lambda: F.col("word_chars") > 20 * F.col("n_words")),
)

BASE_POLICY = ("few_words", "repeated_windows")

# Policies by version: the rules that reject a document.
POLICIES = {
    1: BASE_POLICY,
    2: BASE_POLICY + ("symbols", "shouting", "repeated_lines", "long_words"),
}
CURRENT_POLICY = 2


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where a lambda inside reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of every three consecutive words, in order."""
    def windows(hashes: Column) -> Column:
        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
        return F.transform(firsts, lambda h, i: h.bitwiseXOR(F.shiftleft(F.get(hashes, i + 1), 21)).bitwiseXOR(
            F.shiftrightunsigned(F.get(hashes, i + 2), 17)).bitwiseXOR(F.shiftleft(F.get(hashes, i + 2), 43)))
    return _bind(F.transform(words, lambda w: F.xxhash64(w)), windows)


def _windowed_repeats(words: Column) -> Column:
    """Words lying in a three-word window that occurs at least twice in the text.

    Most texts repeat no window, which a count of distinct hashes settles. For the
    others each hash is packed with its position into one long and sorted, so that
    equal windows become neighbours: n log n in the text's length. Packing gives the
    position just the low bits it needs and leaves the rest to the hash.
    """
    def starts(bound: Column) -> Column:
        packed = F.sort_array(F.transform(bound["hashes"], lambda h, i: F.call_function(
            "shiftleft", h, bound["bits"]).bitwiseOR(i.cast("long"))))

        def repeated(ranked: Column) -> Column:
            def same(x: Column, other: Column) -> Column:
                return F.coalesce(F.call_function("shiftright", x.bitwiseXOR(other), bound["bits"]) == 0, F.lit(False))
            twins = F.filter(ranked, lambda x, i: same(x, F.get(ranked, i - 1)) | same(x, F.get(ranked, i + 1)))
            position = F.call_function("shiftleft", F.lit(1).cast("long"), bound["bits"]) - 1
            return F.sort_array(F.transform(twins, lambda x: x.bitwiseAND(position)))
        return _bind(packed, repeated)

    def covered(found: Column) -> Column:
        new_words = F.transform(
            found, lambda at, i: F.coalesce(F.least(F.lit(3).cast("long"), at - F.get(found, i - 1)), F.lit(3)))
        return F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes))).cast("int")
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            _bind(_bind(F.struct(hashes.alias("hashes"), bits.alias("bits")), starts), covered))

    return _bind(_window_hashes(words), count)


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of measurements per document; see the column names for what they count."""
    body = whole_text(text)
    split = docs.select(
        F.col(doc_id).alias("doc_id"),
        body.alias("body"),
        F.array_remove(F.split(body, BLANK_CLASS + "+"), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _bind(F.col("words"), _windowed_repeats).alias("n_repeat_words"))


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Measurements plus ``failed``: bit k is set when ``rules[k]`` fails."""
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(rules):
        failed = failed.bitwiseOR(F.when(rule.fails(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, doc_id, text).withColumn("failed", failed)


def policy_mask(policy: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    names = [r.name for r in rules]
    return sum(1 << names.index(name) for name in policy)


def passes(policy: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> Column:
    """True when a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def policy_ablation(ledger: DataFrame, policy: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents only this rule rejects.

    One aggregate over the bits grouped by their combination, at most 2^rules rows.
    """
    mask = policy_mask(policy, rules)
    combos = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
              .agg(F.count("*").alias("n")))
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,), rules)).cast("long").alias("bit"))
        for name in policy]))
    return (combos.select("bits", "n", each.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failing"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_rejected_alone")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document and whether the current policy keeps it."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        passes(POLICIES[CURRENT_POLICY]).alias("kept"), "failed")


def keep_good_documents(docs: DataFrame, policy: tuple[str, ...] = POLICIES[CURRENT_POLICY]) -> DataFrame:
    """The documents that pass a policy, with their own columns.

    The whole row serves as the ledger's id, so nothing is joined back and no
    column of the input can clash with a measurement.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rule_ledger(rows, doc_id="row", text="row.text").where(passes(policy)).select("doc_id.*")

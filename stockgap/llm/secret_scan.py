"""Secrets in texts: known shapes, and random strings that a tokenizer finds costly.

Passwords and keys given by name, cloud access keys and long hexadecimal strings have
fixed shapes and are found by pattern. Other keys look like nothing in particular,
except that no language model vocabulary has words for them: where ordinary text takes
a token for every four characters or so, a random string takes one for fewer than two.
Long strings of key characters with a low characters-per-token ratio are
reported as ``random``, unless they are known digests or identifiers: hexadecimal
digests of usual lengths, UUIDs, numbers with separators, and names made of words (any
letters in a row) and numbers.

Each text is scanned whole, in its own task; nothing is shuffled. The vocabulary (under
a megabyte) is broadcast.

Defined cases: a null or empty text has no spans; repeated rows are scanned one by one;
columns beside the id and the text are ignored; an empty table gives an empty result.
Letters of names such as ``password`` match in either case, ASCII only.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stockgap.llm.tables import read_table, whole_text

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary splits text before merging: contractions, words, numbers, signs, blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
SHORTEST = {"assign": 8, "access": 16, "hex": 32}
KINDS = ("assign", "access", "hex", "random")

MIN_RANDOM_CHARS = 20
# Random strings of 20 characters and more stay under this ratio in 99 of 100 cases.
MAX_CHARS_PER_TOKEN = 2.0
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % MIN_RANDOM_CHARS)
IDENTIFIER = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?:[A-Za-z]+[0-9]{0,4}|[0-9]+)(?:[+/_-]+(?:[A-Za-z]+[0-9]{0,4}|[0-9]+))*[+/_=-]*")
# Long candidates are encoded in parts, which keeps the merge step linear.
PART_CHARS = 512


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The vocabulary, built once per worker process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("secret-scan", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def chars_per_token(string: str, vocabulary: tiktoken.Encoding) -> float:
    parts = (string[k:k + PART_CHARS] for k in range(0, len(string), PART_CHARS))
    return len(string) / max(sum(len(vocabulary.encode_ordinary(part)) for part in parts), 1)


def shaped_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets with a known shape; end is exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= SHORTEST["assign"]]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= SHORTEST["access"]]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= SHORTEST["hex"]]
    return found


def random_strings(text: str, known: list[tuple[int, int, int]], vocabulary: tiktoken.Encoding,
                   max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """Strings outside the ``known`` spans that look random to the vocabulary."""
    found = []
    spans = sorted((start, end) for start, _, end in known)
    passed = 0
    reach = 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while passed < len(spans) and spans[passed][0] < end:
            reach = max(reach, spans[passed][1])
            passed += 1
        if reach <= start and not IDENTIFIER.fullmatch(match[0]) and chars_per_token(match[0], vocabulary) < max_chars_per_token:
            found.append((start, 3, end))
    return found


def find_secrets(docs: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text",
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """The id and ``secrets`` of every document: kind, start and end (exclusive) in code points, in text order."""
    with open(vocabulary_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(doc_id), whole_text(text).alias("_text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    schema = docs.select(doc_id).schema.add("secrets", ArrayType(
        StructType().add("kind", "string").add("start", "long").add("end", "long")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoding(shared.value)
        for batch in batches:
            secrets = []
            for body in batch.column(1):
                body = body.as_py()
                shaped = shaped_secrets(body)
                found = sorted(shaped + random_strings(body, shaped, vocabulary, max_chars_per_token))
                secrets.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(secrets, pa.list_(span))], schema.names)

    return rows.mapInArrow(run, schema)


def spans_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: secrets of each known shape, a digest of their places, and all spans."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    found = find_secrets(read_table(spark, tables_dir, "documents"), path)
    shaped = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[_count(kind) for kind in KINDS[:3]],
                        F.sha2(spans_text(shaped).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"), _count("random"))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

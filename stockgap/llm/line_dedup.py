"""Removal of lines that many documents share, such as licences, menus and page headers.

Long lines are normalised, exploded and hashed; a hash found in enough distinct
documents marks its lines for removal everywhere but in the last document that
holds it. Only hashes and line positions are shuffled until the marked positions
meet their documents, where the surviving lines are joined again in order.

Defined cases: a null or empty text is one empty line; a null id counts as one
document with the smallest id; rows sharing an id count as one document; extra
columns are carried through; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.llm.tables import BLANKS, read_table, whole_text
from stockgap.session import ensure_checkpoint_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_CHARS = 40
MIN_DOCUMENTS = 5
REPORT = "line_dedup"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    # The built-in lower() also changes accented letters, so it serves pure ASCII only.
    return F.when(F.octet_length(trimmed) == F.length(trimmed), F.lower(trimmed)).otherwise(
        F.translate(trimmed, CAPITALS, CAPITALS.lower()))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _row_key(doc_id: str, text: str) -> list[Column]:
    """Two hashes naming a row by id and text, never null, to bring positions back to it."""
    return [F.xxhash64(doc_id, text).alias("_k1"), F.hash(text, doc_id).alias("_k2")]


def hashed_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Hashed long lines with their document and position."""
    keys = F.transform(_lines(whole_text(text)), lambda line: F.when(F.length(line) >= min_chars, line_key(line)))
    return (docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2 ** 63))).alias("doc"), *_row_key(doc_id, text),
                        F.posexplode(keys).alias("at", "key"))
            .where(F.length("key") >= min_chars)
            .select("doc", "_k1", "_k2", "at", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")))


def common_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Hashes of lines held by at least ``min_documents`` documents, with the last such document."""
    return (lines.select("h1", "h2", "doc").distinct()
            .groupBy("h1", "h2").agg(F.count("*").alias("n_documents"), F.max("doc").alias("last_doc"))
            .where(F.col("n_documents") >= min_documents))


def drop_common_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS, report: str = REPORT) -> DataFrame:
    """The input with cleaned ``text`` and the counts ``n_lines`` and ``n_dropped`` in the column ``report``.

    An input column of that name is replaced; name another report to keep it.
    """
    # Both the counts and the positions need the hashed lines, so they are computed once.
    ensure_checkpoint_dir(docs.sparkSession)
    lines = hashed_lines(docs, doc_id, text, min_chars).checkpoint()
    dropped = (lines.join(common_lines(lines, min_documents), ["h1", "h2"]).where(F.col("doc") != F.col("last_doc"))
               .groupBy("_k1", "_k2").agg(F.sort_array(F.collect_set("at")).alias("_dropped")))
    keys = _row_key(doc_id, text)
    marked = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *keys)
              .join(dropped, ["_k1", "_k2"], "left"))
    body = whole_text("_row." + text)
    parts = marked.select("_row", F.coalesce("_dropped", F.array().cast("array<int>")).alias("_dropped"), body.alias("_body"))
    lines = _lines(F.col("_body"))
    kept = F.when(F.size("_dropped") == 0, F.col("_body")).otherwise(F.array_join(_without(lines, F.col("_dropped")), "\n"))
    done = parts.select("_row", kept.alias("_kept"), F.struct(
        F.size(lines).cast("long").alias("n_lines"), F.size("_dropped").cast("long").alias("n_dropped")).alias(report))
    return done.select(*[(F.col("_kept") if c == text else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns if c != report],
                       report)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` less the sorted positions ``dropped``: the slices between them, in linear time."""
    def gaps(bound: Column) -> Column:
        pieces = F.transform(F.concat(bound["dropped"], F.array(F.size(bound["lines"]))), lambda end, i: F.slice(
            bound["lines"], F.coalesce(F.get(bound["dropped"], i - 1) + 2, F.lit(1)),
            end - F.coalesce(F.get(bound["dropped"], i - 1) + 1, F.lit(0))))
        return F.flatten(pieces)
    return F.element_at(F.transform(F.array(F.struct(lines.alias("lines"), dropped.alias("dropped"))), gaps), 1)


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped and a digest of the text that stays."""
    cleaned = drop_common_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "line_dedup.n_lines", "line_dedup.n_dropped",
                          F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))

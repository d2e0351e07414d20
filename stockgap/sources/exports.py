"""Parsing of raw warehouse report exports, one row per text line.

Exports are tab-separated text with a title block, a header line at a fixed
position, a blank line, then data; page breaks repeat the title and header,
demand ends with a totals line and despatch with a two-line footer. Columns
are found by header name, since exports may carry more columns in any order.

Input is a DataFrame of report lines: ``file_name``, ``feed``, ``line_no``
(zero-based, blank lines counted) and ``text``. Each file's header is taken
from its own header line through a one-row-per-file table, which is broadcast
after a check of its size, so the lines of a file stay where they were read.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockgap.functions.columns import clean_field, to_bigint, whole_number
from stockgap.operators.joins import bounded_broadcast


@dataclass(frozen=True)
class ReportLayout:
    """Where a feed's header sits and which columns it must deliver.

    ``columns`` maps report header names to output column names, in output
    order; ``integers`` lists header names that must hold whole numbers.
    ``footer_lines`` is the number of trailing lines dropped by position.
    ``null_words`` are read as missing values; by default only empty fields are.
    """

    feed: str
    header_line: int
    skip_lines: tuple[int, ...]
    columns: tuple[tuple[str, str], ...]
    integers: tuple[str, ...] = ()
    footer_lines: int = 0
    null_words: tuple[str, ...] = ()


DEMAND_LAYOUT = ReportLayout(
    feed="demand", header_line=3, skip_lines=(0, 1, 2, 4),
    columns=(("Delivery", "delivery"), ("DlvTy", "dlv_type"), ("Ship-to", "ship_to"),
             ("Material", "material"), ("Dlv.qty", "dlv_qty")),
    integers=("Delivery", "Ship-to", "Dlv.qty"))

DESPATCH_LAYOUT = ReportLayout(
    feed="despatch", header_line=3, skip_lines=(0, 1, 2, 4),
    columns=(("Reference", "reference"), ("Material", "material"), ("Quantity", "quantity")),
    integers=("Reference", "Quantity"), footer_lines=2)

STOCK_LAYOUT = ReportLayout(
    feed="stock", header_line=4, skip_lines=(0, 1, 2, 3, 5),
    columns=(("Material", "material"), ("SLoc", "sloc"), ("Typ", "storage_type"),
             ("StorageBin", "storage_bin"), ("Avail.st", "avail_raw"), ("Lst.plcmnt", "last_placement")))

# Words that pandas reads as missing values, for a layout's ``null_words``.
PANDAS_NULL_WORDS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                     "NULL", "NaN", "n/a", "nan", "null")

LAYOUTS = {layout.feed: layout for layout in (DEMAND_LAYOUT, DESPATCH_LAYOUT, STOCK_LAYOUT)}


def file_day(file_name: str | Column = "file_name") -> Column:
    """The business day named by the 8-digit yyyymmdd in a file name; null for an impossible date."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.nullif(F.regexp_extract(c, r"(\d{8})", 1), F.lit("")), "yyyyMMdd")


def _fields(text: Column) -> Column:
    """Tab fields of a line with leading spaces removed."""
    return F.transform(F.split(text, "\t", -1), lambda f: F.ltrim(f))


def _value(fields: Column, header: Column, name: str, null_words: tuple[str, ...]) -> Column:
    """The field under header ``name``: empty text, null words and absent columns are null."""
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, clean_field(F.get(fields, pos - 1), null_words))


def _file_heads(feed: DataFrame, layout: ReportLayout) -> DataFrame:
    """One row per file that has a header line: the header's text and the last line number."""
    header = F.col("line_no") == layout.header_line
    heads = (feed.groupBy("file_name")
             .agg(F.max(F.when(header, F.col("text"))).alias("_header_text"),
                  F.max("line_no").alias("_last_line"))
             .where(F.col("_header_text").isNotNull()))
    return bounded_broadcast(heads, bound=feed.where(header).select("file_name"))


def _slot(layout: ReportLayout, name: str) -> str:
    """Internal column holding the value under header ``name`` (header names may contain dots)."""
    return f"_v{[n for n, _ in layout.columns].index(name)}"


def candidate_lines(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """Data lines of one feed with their raw field values, after position filters.

    Drops title, header and blank positions, the footer, lines whose fields
    are all null and repeated header lines. Adds one column per report
    header name (cleaned text, named by ``_slot``) and ``_fields``.
    """
    feed = lines.where(F.col("feed") == layout.feed)
    data = (feed.where(F.col("line_no") > max(layout.skip_lines + (layout.header_line,)))
            .join(_file_heads(feed, layout), "file_name")
            .withColumn("_header", _fields(F.col("_header_text"))))
    if layout.footer_lines:
        data = data.where(F.col("line_no") <= F.col("_last_line") - layout.footer_lines)
    fields = _fields(F.col("text"))
    data = data.withColumn("_fields", fields)
    for name, _ in layout.columns:
        data = data.withColumn(_slot(layout, name), _value(F.col("_fields"), F.col("_header"), name, layout.null_words))
    any_value = F.lit(False)
    for name, _ in layout.columns:
        any_value = any_value | F.col(_slot(layout, name)).isNotNull()
    repeated_header = F.col("_fields") == F.col("_header")
    return data.where(any_value & ~repeated_header)


def _first_bad(layout: ReportLayout) -> Column:
    """Header name of the first integer field that is no whole number or exceeds bigint, else null."""
    expr = None
    for name in layout.integers:
        v = F.col(_slot(layout, name))
        bad = v.isNotNull() & (~whole_number(v) | v.try_cast("bigint").isNull())
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def parse_export(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """Typed rows of one feed: snapshot_day, file_name, line_no, then the layout's columns.

    Integer columns become bigint; lines with a malformed integer are left out
    (see ``quarantine``).
    """
    cand = candidate_lines(lines, layout).withColumn("_bad", _first_bad(layout))
    good = cand.where(F.col("_bad").isNull())
    out = [file_day().alias("snapshot_day"), "file_name", "line_no"]
    for name, column in layout.columns:
        v = F.col(_slot(layout, name))
        value = v.try_cast("bigint") if name in layout.integers else v
        out.append(value.alias(column))
    return good.select(*out)


def quarantine(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """Lines of one feed rejected for a malformed integer, with the failing column and value."""
    cand = candidate_lines(lines, layout).withColumn("_bad", _first_bad(layout))
    bad = cand.where(F.col("_bad").isNotNull())
    value = F.lit(None).cast("string")
    for name in layout.integers:
        value = F.when(F.col("_bad") == name, F.col(_slot(layout, name))).otherwise(value)
    return bad.select("file_name", "line_no", "feed", "text", F.col("_bad").alias("column"),
                      value.alias("value"))


# The report header of each feed's quantity.
QUANTITY_NAMES = {"demand": "Dlv.qty", "despatch": "Quantity", "stock": "Avail.st"}


def incomplete_lines(lines: DataFrame, layout: ReportLayout, null_words: tuple[str, ...] = PANDAS_NULL_WORDS) -> DataFrame:
    """Data lines of one feed in which a required field is empty or one of ``null_words``.

    ``words_only`` marks lines that are complete but for such words. Totals lines of the
    demand export, which hold a quantity alone, are no data and left out.
    """
    cand = candidate_lines(lines, layout)
    quantity = QUANTITY_NAMES[layout.feed]

    def known(name: str) -> Column:
        return clean_field(F.col(_slot(layout, name)), null_words)

    names = [name for name, _ in layout.columns]
    missing = F.array_compact(F.array(*[F.when(known(n).isNull(), F.lit(n)) for n in names]))
    no_field = reduce(Column.__or__, [F.col(_slot(layout, n)).isNull() for n in names])
    found = cand.select("file_name", "line_no", "feed", F.array_sort(missing).alias("missing_columns"), (~no_field).alias("words_only"),
                        known("Material").alias("material"), known(quantity).alias("quantity")).where(F.size("missing_columns") > 0)
    if layout.feed == "demand":
        found = found.where((F.size("missing_columns") < len(names) - 1) | F.col("quantity").isNull())
    return found


def _file_figures(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """What each data or closing line of a feed adds to its file's control figures."""
    quantity = F.col(_slot(layout, QUANTITY_NAMES[layout.feed]))
    units = to_bigint(quantity)
    others = [F.col(_slot(layout, name)) for name, _ in layout.columns if name != QUANTITY_NAMES[layout.feed]]
    cand = candidate_lines(lines, replace(layout, footer_lines=0))
    from_end = F.col("_last_line") - F.col("line_no")
    if layout.footer_lines:
        closing, totals = from_end < layout.footer_lines, from_end == 1
    else:
        closing = totals = units.isNotNull() & reduce(Column.__and__, [c.isNull() for c in others])
    sound = _first_bad(layout).isNull()
    return cand.select("file_name", "feed", (~closing & sound).alias("read"), (~closing & ~sound).alias("quarantined"),
                       F.when(~closing & sound, units).alias("units"),
                       F.when(totals, F.struct("line_no", units.alias("units"))).alias("totals"),
                       F.when(closing & (from_end == 0) & F.lit(layout.footer_lines > 0), units).alias("stated_lines"))


def control_totals(lines: DataFrame) -> DataFrame:
    """Rows and units read from each demand and despatch export against those its closing lines state.

    Demand ends with a line that holds the total quantity alone. Despatch ends with the
    total quantity and, below it, the number of lines. A file that was cut short has
    lost them (``no_totals``) or states more than was read. Files without a header
    line are listed with nothing read.
    """
    layouts = (DEMAND_LAYOUT, DESPATCH_LAYOUT)
    files = lines.where(F.col("feed").isin([layout.feed for layout in layouts])).select("file_name", "feed").distinct()
    # The bare file names take part in the aggregate, which saves an outer join.
    figures = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*(_file_figures(lines, x) for x in layouts), files])
    no_units = F.lit(0).cast("bigint")
    per_file = figures.groupBy("file_name", "feed").agg(
        F.count_if("read").alias("n_read"), F.count_if("quarantined").alias("n_quarantined"),
        F.coalesce(F.sum("units"), no_units).alias("units_read"), F.max("stated_lines").alias("stated_lines"),
        F.max("totals")["units"].alias("stated_units"))
    gap = F.col("stated_units") - F.col("units_read")
    status = (F.when(F.col("stated_units").isNull(), "no_totals")
              .when(F.col("stated_lines") != F.col("n_read") + F.col("n_quarantined"), "lines_differ")
              .when(gap != 0, "units_differ").otherwise("ok"))
    return per_file.select("file_name", "feed", "n_read", "n_quarantined", "units_read", "stated_lines", "stated_units",
                           gap.alias("unit_gap"), status.alias("status"))


def layout_check(lines: DataFrame) -> DataFrame:
    """Per file: header found, missing and extra columns, line counts.

    ``n_data`` counts the lines the feed's parser returns plus those it quarantines.
    """
    checks = []
    for layout in LAYOUTS.values():
        feed = lines.where(F.col("feed") == layout.feed)
        names = F.filter(_fields(F.col("_header_text")), lambda f: f != "")
        required = F.array(*[F.lit(n) for n, _ in layout.columns])
        per_file = (feed.join(_file_heads(feed, layout).drop("_last_line"), "file_name", "left")
                    .groupBy("file_name", "feed", "_header_text")
                    .agg(F.count(F.lit(1)).alias("n_lines"),
                         F.count(F.when((F.col("line_no") > layout.header_line)
                                        & (F.col("text") == F.col("_header_text")), F.lit(1)))
                         .alias("n_repeated_headers")))
        n_data = (candidate_lines(lines, layout).groupBy("file_name")
                  .agg(F.count(F.lit(1)).alias("n_data")))
        checks.append(
            per_file.join(n_data, "file_name", "left").select(
                "file_name", "feed", F.lit(layout.header_line).cast("int").alias("header_line"),
                F.array_sort(F.array_except(required, F.coalesce(names, F.array().cast("array<string>"))))
                .alias("missing_columns"),
                F.array_sort(F.array_except(F.coalesce(names, F.array().cast("array<string>")), required))
                .alias("extra_columns"),
                "n_lines", "n_repeated_headers",
                F.coalesce(F.col("n_data"), F.lit(0)).cast("bigint").alias("n_data")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


FEEDS = ("demand", "despatch", "stock")


def snapshot_gate(lines: DataFrame, feeds=FEEDS) -> DataFrame:
    """Per export day and feed: number of report files, and whether the day may run.

    ``lines`` needs only ``file_name`` and ``feed``: report lines, or a file listing.
    """
    files = (lines.select("file_name", "feed").distinct()
             .withColumn("snapshot_day", file_day())
             .where(F.col("snapshot_day").isNotNull()))
    counts = files.groupBy("snapshot_day", "feed").agg(F.count(F.lit(1)).alias("n_files"))
    grid = (files.select("snapshot_day").distinct()
            .select("snapshot_day", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed")))
    per_feed = (grid.join(counts, ["snapshot_day", "feed"], "left")
                .withColumn("n_files", F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint"))
                .withColumn("ok", F.col("n_files") == 1))
    day_ok = per_feed.groupBy("snapshot_day").agg(F.min("ok").alias("day_ok"))
    return per_feed.join(day_ok, "snapshot_day").select("snapshot_day", "feed", "n_files", "ok", "day_ok")

"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockgap.rules import AttributionRules

QTY = "decimal(18,3)"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def strip_leading(col: str | Column) -> Column:
    """Remove leading spaces only; report exports pad codes with them."""
    return F.ltrim(F.col(col) if isinstance(col, str) else col)


def clean_field(col: str | Column, null_words: tuple[str, ...] = ()) -> Column:
    """A raw report field: leading spaces removed, empty text and ``null_words`` as null."""
    text = strip_leading(col)
    return F.when(~text.isin("", *null_words), text)


def parse_quantity(raw: str | Column) -> Column:
    """Stock quantity text to ``decimal(18,3)``.

    Leading spaces and thousands commas are removed; what is left must be an
    optional minus, digits and an optional fraction. Anything else (``4-``,
    ``*****``, ``#``, blank) is null, so the row survives and counts as zero.
    """
    text = F.regexp_replace(strip_leading(raw), ",", "")
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), text.try_cast(QTY))


def whole_number(raw: str | Column) -> Column:
    """True when text is a whole number (digits with an optional leading minus)."""
    return (F.col(raw) if isinstance(raw, str) else raw).rlike(r"^-?[0-9]+$")


def to_bigint(raw: str | Column) -> Column:
    """Whole-number text to bigint; anything else (or overflow) is null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.when(whole_number(c), c.try_cast("bigint"))


def store_number(entry: str | Column) -> Column:
    """An exclusions-list entry as a store number, or null when it is not one.

    The entry is trimmed of spaces and must then be all digits.
    """
    text = F.trim(F.col(entry) if isinstance(entry, str) else entry)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def day_first_date(text: str | Column) -> Column:
    """``DD.MM.YYYY`` text without leading spaces as a date; anything else is null."""
    t = strip_leading(text)
    return F.when(t.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(t, "dd.MM.yyyy"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.pmod(F.unix_micros(c), F.lit(_MICROS_PER_DAY))
    return F.floor(micros / F.lit(_MICROS_PER_HOUR)).cast("int")


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(column: str, values) -> str:
    """``column IN (...)`` as Spark SQL text; an empty list is false."""
    values = list(values)
    if not values:
        return "false"
    return f"`{column}` IN ({', '.join(sql_string(v) for v in values)})"


def storage_area(storage_type: str, rules: AttributionRules) -> Column:
    """Area of a storage type (exact, case-sensitive); null when unmapped.

    Built as one SQL expression so the rule tables cost one call to the JVM.
    """
    branches = [f"WHEN {sql_in(storage_type, types)} THEN {sql_string(area)}"
                for area, types in rules.area_types if types]
    if not branches:
        return F.lit(None).cast("string")
    return F.expr(f"CASE {' '.join(branches)} END")


def area_rank(area: str, rules: AttributionRules) -> Column:
    """Priority rank of an area; the no-stock area ranks last."""
    branches = [f"WHEN {sql_string(name)} THEN {rank}" for name, rank in rules.area_rank().items()]
    return F.expr(f"CAST(CASE `{area}` {' '.join(branches)} END AS INT)")


def area_label(area: str | Column, net: str | Column) -> Column:
    """Chart legend text such as ``Mezz : 42``; the quantity truncates toward zero."""
    a = F.col(area) if isinstance(area, str) else area
    n = F.col(net) if isinstance(net, str) else net
    return F.concat(a, F.lit(" : "), n.cast("bigint").cast("string"))


def percent_label(net: str, total: str) -> Column:
    """Share as text with one decimal, an exact half going to the even digit (6.25 -> ``6.2%``).

    Works in whole tenths of a percent and on the exact remainder of the division;
    ``net`` and ``total`` are column names of positive quantities.
    """
    tenths = F.expr(f"(1000 * `{net}`) div `{total}`")
    twice_rest = F.expr(f"2 * ((1000 * `{net}`) % `{total}`)")
    above = (twice_rest > F.col(total)) | ((twice_rest == F.col(total)) & (tenths % 2 == 1))
    rounded = tenths + above.cast("int")
    return F.concat(
        F.floor(rounded / 10).cast("bigint").cast("string"),
        F.lit("."),
        F.pmod(rounded, F.lit(10)).cast("string"),
        F.lit("%"),
    )


def material_code_class(material: str | Column) -> Column:
    """Format class of a product code, first rule that applies.

    leading_space, isbn13 (978/979 prefix and a valid check digit), isbn13_bad_check,
    digits, check_x (digits then a final X), other.
    """
    m = F.col(material) if isinstance(material, str) else material
    digits13 = m.rlike(r"^97[89][0-9]{9}[0-9]$")
    weighted = sum(
        (F.substring(m, i + 1, 1).cast("int") * F.lit(1 if i % 2 == 0 else 3) for i in range(13)),
        F.lit(0),
    )
    return (
        F.when(m.startswith(" "), F.lit("leading_space"))
        .when(digits13 & (F.pmod(weighted, F.lit(10)) == 0), F.lit("isbn13"))
        .when(digits13, F.lit("isbn13_bad_check"))
        .when(m.rlike(r"^[0-9]+$"), F.lit("digits"))
        .when(m.rlike(r"^[0-9]+X$"), F.lit("check_x"))
        .otherwise(F.lit("other"))
    )

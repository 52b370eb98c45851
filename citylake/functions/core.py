"""Column expressions shared by every job.

Each helper takes and returns ``Column`` objects built from Spark's own
functions, so they run inside whole-stage code generation on the executors.
Bad input gives NULL instead of an error: ANSI mode is on, so every cast is a
``try_cast`` and every division is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# District code of the city: 75 + 0 or 1 + the two-digit district number.
DISTRICT_CODE_PATTERN = r"^75[01](\d{2})$"
# A one- or two-digit number that is not part of a longer number.
STANDALONE_NUMBER_PATTERN = r"(?<!\d)(\d{1,2})(?!\d)"
# District numbers run from 1 to 20.
MIN_DISTRICT, MAX_DISTRICT = 1, 20

# Inclusive bounding box of the city (WGS84 degrees).
CITY_BOX = {"min_lon": 2.22, "max_lon": 2.47, "min_lat": 48.81, "max_lat": 48.91}

# Text accepted as "true" by loose boolean columns (compared trimmed, lower case).
TRUTHY_VALUES = ("1", "true", "t", "yes", "oui", "vrai")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to(c: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals: ``rint(x * 10^d) / 10^d``.

    One rounding rule for every score so ties land on the same side whatever
    the engine; multiplying first keeps the order of operations fixed.
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: Column | str) -> Column:
    """Double column with NaN turned into NULL."""
    c = col_of(c).cast("double")
    return F.when(~F.isnan(c), c)


def to_double(c: Column | str) -> Column:
    """Loose text or number to a double; non-numbers and NaN give NULL.

    Spark's text-to-number cast ignores surrounding white space, so numeric
    columns are cast directly, with no round trip through text."""
    return nan_to_null(col_of(c).try_cast("double"))


def in_district_range(n: Column) -> Column:
    return F.when((n >= MIN_DISTRICT) & (n <= MAX_DISTRICT), n)


def parse_district(c: Column | str) -> Column:
    """District 1..20 from a code or loose text, else NULL.

    Trimmed ``75[01]NN`` gives NN; otherwise the first one- or two-digit
    number that stands alone (``PARIS 17E ARRDT`` and ``17e`` give 17).
    """
    s = F.trim(col_of(c).cast("string"))
    code = F.regexp_extract(s, DISTRICT_CODE_PATTERN, 1)
    loose = F.regexp_extract(s, STANDALONE_NUMBER_PATTERN, 1)
    digits = F.when(code != "", code).otherwise(loose)
    return in_district_range(digits.try_cast("int"))


def district_from_code(c: Column | str, trim: bool = True) -> Column:
    """District 1..20 only from a strict ``75[01]NN`` code, else NULL."""
    s = col_of(c).cast("string")
    if trim:
        s = F.trim(s)
    code = F.regexp_extract(s, DISTRICT_CODE_PATTERN, 1)
    return in_district_range(F.when(code != "", code).try_cast("int"))


def district_from_address(number: Column | str, fields: list[Column | str]) -> Column:
    """A numeric district if given, else ``Paris N`` in the first field that has one.

    The whole number after "Paris" is read, so "Paris 15" is 15, never 1.
    """
    num_text = F.trim(col_of(number).cast("string"))
    numeric = in_district_range(F.when(num_text.rlike(r"^\d+$"), num_text).try_cast("int"))
    found = []
    for f in fields:
        digits = F.regexp_extract(col_of(f).cast("string"), r"(?i)paris\s+(0*(?:1\d|20|[1-9]))(?!\d)", 1)
        found.append(in_district_range(F.when(digits != "", digits).try_cast("int")))
    return F.coalesce(numeric, *found)


def is_truthy(c: Column | str) -> Column:
    """Loose boolean: true for 1, true, t, yes, oui, vrai in any case; else false."""
    return F.coalesce(F.lower(F.trim(col_of(c).cast("string"))).isin(*TRUTHY_VALUES), F.lit(False))


def loose_float(c: Column | str, default: float = 0.0) -> Column:
    """Loose text to a number; NULL, empty, NaN and non-numbers give ``default``."""
    return F.coalesce(to_double(c), F.lit(float(default)))


def safe_share(part: Column, total: Column, digits: int, scale: float = 100.0) -> Column:
    """``round(scale * part / total, digits)``, or 0 when the total is 0 or NULL."""
    return F.when(F.coalesce(total, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        round_to(F.lit(scale) * part.cast("double") / total.cast("double"), digits))


# DuckDB spellings of the parsing rules above, for reference SQL that states a
# job's result.  ``{c}`` is replaced by a column expression.  DuckDB regular
# expressions have no look-behind, so a stand-alone number is matched with
# its neighbouring non-digit characters and the number taken as group 2.
SQL_NUM = "(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
SQL_DISTRICT_FROM_CODE = (
    "(CASE WHEN regexp_full_match(trim({c}), '75[01][0-9]{{2}}') "
    "AND CAST(substr(trim({c}), 4, 2) AS INTEGER) BETWEEN 1 AND 20 "
    "THEN CAST(substr(trim({c}), 4, 2) AS INTEGER) END)")
SQL_PARSE_DISTRICT = (
    "(CASE WHEN regexp_full_match(trim({c}), '75[01][0-9]{{2}}') THEN "
    "(CASE WHEN CAST(substr(trim({c}), 4, 2) AS INTEGER) BETWEEN 1 AND 20 "
    "THEN CAST(substr(trim({c}), 4, 2) AS INTEGER) END) "
    "ELSE (CASE WHEN TRY_CAST(regexp_extract(trim({c}), '(^|[^0-9])([0-9]{{1,2}})([^0-9]|$)', 2) AS INTEGER) "
    "BETWEEN 1 AND 20 THEN TRY_CAST(regexp_extract(trim({c}), '(^|[^0-9])([0-9]{{1,2}})([^0-9]|$)', 2) AS INTEGER) "
    "END) END)")


def sql_round(expr: str, digits: int) -> str:
    """DuckDB spelling of :func:`round_to` (half to even, same order of operations)."""
    scale = float(10 ** digits)
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"

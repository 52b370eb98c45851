"""Whole-table rule cascades and schema conforming.

A cascade applies the first rule that keeps at least one row of a table (or of
each group, such as a dataset id).  The "does any row pass" flags are computed
by one partial aggregate, which is tiny (one row per group), and joined back on
the group key, so the fact table is read once more but never shuffled as a
whole and never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.core import CITY_BOX, MAX_DISTRICT, MIN_DISTRICT, col_of


def in_box(point: Column | str, box: dict | None = None) -> Column:
    """Point inside an inclusive lon/lat box (NULL points never are)."""
    b = box or CITY_BOX
    p = col_of(point)
    return F.coalesce((p["lon"] >= b["min_lon"]) & (p["lon"] <= b["max_lon"])
                      & (p["lat"] >= b["min_lat"]) & (p["lat"] <= b["max_lat"]), F.lit(False))


def apply_cascade(df: DataFrame, rules: list[Column], group_cols: list[str] | None = None,
                  rule_col: str = "rule") -> DataFrame:
    """Keep the rows passing the first rule that any row (of the group) passes.

    ``rules`` are boolean columns; when none passes, every row is kept and the
    rule number is ``len(rules) + 1``.  Adds ``rule_col``.
    """
    group_cols = list(group_cols or [])
    rules = [F.coalesce(r, F.lit(False)) for r in rules]
    flag_names = [f"__any{i}" for i in range(len(rules))]
    tagged = df.withColumns({f"__r{i}": r for i, r in enumerate(rules)})
    flags = tagged.groupBy(*group_cols).agg(*[F.bool_or(f"__r{i}").alias(n) for i, n in enumerate(flag_names)])
    chosen = F.lit(len(rules) + 1)
    for i in reversed(range(len(rules))):
        chosen = F.when(F.col(flag_names[i]), F.lit(i + 1)).otherwise(chosen)
    flags = F.broadcast(flags.select(*group_cols, chosen.alias(rule_col)))
    # One flag row per group (or one row in all): broadcast, so the fact side is never shuffled.
    joined = tagged.join(flags, on=group_cols, how="inner") if group_cols else tagged.crossJoin(flags)
    keep = F.lit(False)
    for i in range(len(rules)):
        keep = keep | ((F.col(rule_col) == i + 1) & F.col(f"__r{i}"))
    keep = keep | (F.col(rule_col) == len(rules) + 1)
    return joined.where(keep).drop(*[f"__r{i}" for i in range(len(rules))])


def filter_to_city(df: DataFrame, district: Column | str, point: Column | str,
                   group_cols: list[str] | None = None, box: dict | None = None) -> DataFrame:
    """Keep rows with a district 1..20; if none has one, rows inside the city
    box; if none is inside, every row.  Decided per group; adds ``rule``."""
    d = col_of(district)
    rules = [(d >= MIN_DISTRICT) & (d <= MAX_DISTRICT), in_box(point, box)]
    return apply_cascade(df, rules, group_cols)


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    return F.lower(F.trim(col_of(c).cast("string"))).startswith(prefix.lower())


def contains_ci(c: Column | str, text: str) -> Column:
    return F.lower(F.trim(col_of(c).cast("string"))).contains(text.lower())


# Region-to-city rules by column: codes starting with 75, department columns
# starting with 75 or naming the city, and town columns naming the city.
POSTCODE_COLUMNS = ["code_postal", "cp", "codepostal", "code_commune_insee", "arrpostalregion"]
DEPARTMENT_COLUMNS = ["departement", "dep", "code_dep", "num_dep"]
TOWN_COLUMNS = ["arrtown", "town", "ville", "city_name", "commune_name", "nom_commune", "commune"]


def region_rules(df: DataFrame, point: Column | str | None = None, city: str = "paris",
                 code_prefix: str = "75") -> list[Column]:
    """Rules for :func:`filter_region_cascade`, one per present column, in order:
    postcodes, departments, towns, then the city box."""
    cols = set(df.columns)
    rules = [starts_with_ci(c, code_prefix) for c in POSTCODE_COLUMNS if c in cols]
    rules += [starts_with_ci(c, code_prefix) | contains_ci(c, city) for c in DEPARTMENT_COLUMNS if c in cols]
    rules += [contains_ci(c, city) for c in TOWN_COLUMNS if c in cols]
    if point is not None:
        rules.append(in_box(point))
    return rules


def filter_region_cascade(df: DataFrame, rules: list[Column]) -> DataFrame:
    """Keep region-wide rows that belong to the city by the first rule that
    keeps anything; adds ``rule`` (``len(rules) + 1`` means all rows)."""
    return apply_cascade(df, rules)


def conform_schema(df: DataFrame, aliases: dict[str, list[str]], keep: list[str]) -> DataFrame:
    """Rename the first alias present to each absent target, then keep the
    listed columns that exist, in list order.  Never overwrites a column."""
    cols = list(df.columns)
    renames: dict[str, str] = {}
    for target, candidates in aliases.items():
        if target in cols:
            continue
        for c in candidates:
            if c in cols and c not in renames:
                renames[c] = target
                break
    current = {renames.get(c, c): c for c in cols}
    return df.select(*[F.col(f"`{current[k]}`").alias(k) for k in keep if k in current])

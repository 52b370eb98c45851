"""Free-text labels: opening hours, transport modes and mojibake repair."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from citylake.functions.core import col_of

# Opening range of one day, like ``08h00 - 20h30``.
HOURS_PATTERN = r"(\d{1,2})h(\d{2})\s*-\s*(\d{1,2})h(\d{2})"
# The seven day columns of the green-space table, Monday first.
DAY_COLUMNS = ["horaires_lundi", "horaires_mardi", "horaires_mercredi", "horaires_jeudi",
               "horaires_vendredi", "horaires_samedi", "horaires_dimanche"]

# Substrings that classify a transport mode label (lower case).
HEAVY_MODES = ["metro", "rer", "tram", "train", "val"]
CYCLE_MODES = ["velo", "vélo", "trott", "cycl"]
BUS_MODES = ["bus"]
MOTORISED_MODES = ["motor", "moto", "veh", "véh", "auto", "voiture", "car", "camion"]


def day_hours(c: Column | str) -> Column:
    """Hours open in one day's text: 24 for 00h00 to 23h59 or later, else
    ``max(end - start, 0)``; 0 without a match."""
    s = col_of(c)
    parts = [F.regexp_extract(s, HOURS_PATTERN, i).try_cast("int") for i in range(1, 5)]
    h1, m1, h2, m2 = parts
    start = h1 * 60 + m1
    end = h2 * 60 + m2
    hours = (F.when((start == 0) & (end >= 23 * 60 + 59), F.lit(24.0))
             .otherwise(F.greatest((end - start).cast("double") / F.lit(60.0), F.lit(0.0))))
    return F.coalesce(hours, F.lit(0.0))


def weekly_hours(days: list[Column | str] | None = None) -> Column:
    """Sum of the day hours; NULL only when every day is NULL or empty."""
    days = [col_of(d) for d in (days or DAY_COLUMNS)]
    total = sum((day_hours(d) for d in days[1:]), day_hours(days[0]))
    any_text = F.greatest(*[F.coalesce(F.length(F.trim(d)), F.lit(0)) for d in days]) > 0
    return F.when(any_text, total)


def contains_any(c: Column | str, needles: list[str]) -> Column:
    """Lower-cased, trimmed text contains one of ``needles``; false for NULL."""
    s = F.lower(F.trim(col_of(c)))
    hit = F.lit(False)
    for n in needles:
        hit = hit | s.contains(n)
    return F.coalesce(hit, F.lit(False))


def mode_flags(mode: Column | str, lane: Column | str | None = None) -> dict[str, Column]:
    """The five overlapping mode flags; ``cycle_lane`` reads the lane text."""
    flags = {
        "heavy": contains_any(mode, HEAVY_MODES),
        "cycle": contains_any(mode, CYCLE_MODES),
        "bus": contains_any(mode, BUS_MODES),
        "motorised": contains_any(mode, MOTORISED_MODES),
    }
    if lane is not None:
        flags["cycle_lane"] = contains_any(lane, CYCLE_MODES)
    return flags


def _repair_one(v):
    if v is None:
        return None
    try:
        raw = v.encode("latin-1")
    except UnicodeEncodeError:
        return v
    try:
        fixed = raw.decode("utf-8")
    except UnicodeDecodeError:
        fixed = raw.decode("cp1252", errors="replace")
    if "Ã" in fixed or "�" in fixed:
        return v
    return fixed


def _repair_series(s: pd.Series) -> pd.Series:
    return s.map(_repair_one, na_action="ignore")


_REPAIR_UDF = []


def repair_mojibake(c: Column | str) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1 (``Ã©`` back to ``é``).

    A value is re-encoded as Latin-1 and decoded as UTF-8, else cp1252; the
    result is kept only when free of ``Ã`` and U+FFFD.  Clean text comes back
    unchanged.  It runs as an Arrow-batched pandas UDF, so the per-value Python
    cost stays small and the work is spread over the table's partitions.
    """
    if not _REPAIR_UDF:
        _REPAIR_UDF.append(F.pandas_udf(_repair_series, "string"))
    return _REPAIR_UDF[0](col_of(c))

"""Domain cleaning rules as column expressions: states, seasons, crops, yields.

Where the ingest helpers and the staging SQL disagree, both rules are offered
(for example the strict and the positional season year) and each job names the
one it follows.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ceres import lookups as L
from ceres.functions.text import col_, round_half_away, ustrip


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


# ---------------------------------------------------------------- states

def state_code_trim(c) -> Column:
    """``upper(trim(x))`` of the staging SQL, trimming Unicode whitespace."""
    return F.upper(ustrip(c))


def is_state_code(c) -> Column:
    """True when the text is one of the 27 state codes (after strip and upper-case)."""
    return state_code_trim(c).isin(L.STATE_CODES)


def state_code_from_text(c) -> Column:
    """Two-letter code of a state given as a code or a full name.

    Stripped of Unicode whitespace: empty gives NULL; two characters are upper-cased
    unchecked; a full state name (case-blind, accent-sensitive) gives its code;
    anything else is upper-cased.
    """
    s = ustrip(c)
    by_name = F.try_element_at(_literal_map(L.CODE_BY_LOWER_NAME), F.lower(s))
    return (F.when(s == F.lit(""), F.lit(None).cast("string"))
            .when(F.length(s) == 2, F.upper(s))
            .otherwise(F.coalesce(by_name, F.upper(s))))


def is_state_name(c) -> Column:
    """True when the stripped text is longer than two characters and names a state."""
    s = ustrip(c)
    return (F.length(s) > 2) & F.lower(s).isin(list(L.CODE_BY_LOWER_NAME))


def state_name(code) -> Column:
    return F.coalesce(F.try_element_at(_literal_map(L.STATE_NAME_BY_CODE), col_(code)),
                      F.lit(L.UNKNOWN_STATE_NAME))


def state_region(code) -> Column:
    return F.coalesce(F.try_element_at(_literal_map(L.REGION_BY_CODE), col_(code)),
                      F.lit(L.UNKNOWN_REGION))


# ---------------------------------------------------------------- seasons

def _digits(s: Column, pos: int, n: int) -> Column:
    part = F.substring(s, pos, n)
    return F.when(part.rlike(r"^[0-9]+$"), part.try_cast("long"))


def season_year_positional(c) -> Column:
    """End year of a season by character position, as the staging SQL computes it.

    a = characters 1-4, b = 3-4, c = 6-7; year = (a div 100) * 100 + c, plus 100
    when c < b.  ``1999/00`` is 2000 and ``2023/2024`` is 2120.  NULL when a part
    is not a number.
    """
    s = col_(c)
    a, b, e = _digits(s, 1, 4), _digits(s, 3, 2), _digits(s, 6, 2)
    base = F.floor(a / F.lit(100)).cast("long") * F.lit(100) + e
    return F.when(e < b, base + F.lit(100)).otherwise(base)


def season_year_checked(c) -> Column:
    """End year of a season by the strict rule; NULL for anything but YYYY or YYYY/YY."""
    s = ustrip(c)
    start = F.substring(s, 1, 4).try_cast("long")
    suffix = F.substring(s, 6, 2).try_cast("long")
    base = F.floor(start / F.lit(100)).cast("long") * F.lit(100) + suffix
    two = F.when(suffix < start % F.lit(100), base + F.lit(100)).otherwise(base)
    return (F.when(s.rlike(r"^[0-9]{4}$"), start)
            .when(s.rlike(r"^[0-9]{4}/[0-9]{2}$"), two)
            .cast("long"))


def decade(year) -> Column:
    y = col_(year)
    return (F.floor(y / F.lit(10)) * F.lit(10)).cast("long")


# ---------------------------------------------------------------- crops

def _prefix_match(p: Column) -> Column:
    expr = None
    for prefix, name in L.CROP_PREFIXES:
        cond = p.startswith(prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def crop_name_normalize(c) -> Column:
    """Crop name by the trimming rule.

    Lower-case and match a known prefix; failing that remove every parenthesised
    part (with the whitespace before it), strip, and match again; else that text.
    """
    p = F.lower(col_(c))
    q = ustrip(F.regexp_replace(p, r"(?U)\s*\(.*?\)", ""))
    return F.coalesce(_prefix_match(p), _prefix_match(q), q)


def crop_name_staged(c) -> Column:
    """Crop name by the staging rule: one prefix match, else parentheses removed and
    lower-cased, with nothing trimmed (``'  Soja (x)'`` gives ``'  soja'``)."""
    raw = col_(c)
    return F.coalesce(_prefix_match(F.lower(raw)),
                      F.lower(F.regexp_replace(raw, r"\s*\(.*?\)", "")))


def crop_label(c) -> Column:
    return F.coalesce(F.try_element_at(_literal_map(L.CROP_LABELS), col_(c)),
                      F.lit(L.UNKNOWN_CROP_LABEL))


# ---------------------------------------------------------------- yields

def yield_ratio(production, area) -> Column:
    """Production over area, unrounded; NULL when either is NULL or area is 0."""
    return F.try_divide(col_(production), F.when(col_(area) != 0, col_(area)))


def yield_rounded(production, area) -> Column:
    """Production over area to 2 places (halves away from zero) when area > 0."""
    a = col_(area)
    return F.when(a > 0, round_half_away(col_(production) / a, 2))

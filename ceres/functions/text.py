"""Text and number parsing as native column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.  Words such as NaN or inf never match.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces, ...).

    Spark's ``trim`` removes only ASCII spaces, so a Unicode-aware regex is used.
    """
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def is_blank(c) -> Column:
    """True when the text is NULL or only whitespace."""
    c = col_(c)
    return c.isNull() | (ustrip(c) == F.lit(""))


# The same literal with optional ASCII whitespace around it (the common case), and
# with any Unicode whitespace around it (rare: no-break spaces and the like).
_ASCII_PADDED = r"^[ \t\n\r\f\x0B]*" + DECIMAL_LITERAL[1:-1] + r"[ \t\n\r\f\x0B]*$"
_UNICODE_PADDED = r"(?U)^\s*" + DECIMAL_LITERAL[1:-1] + r"\s*$"


def parse_decimal(c, comma_decimal: bool = True) -> Column:
    """Parse text as a double; NULL for anything but a finite decimal literal.

    With ``comma_decimal`` every comma becomes a dot first, so ``-15,789`` is -15.789
    and ``1.234,5`` is NULL.  Surrounding whitespace is allowed.  NaN and infinity
    give NULL, never a value that would pass a ``> 0`` filter.

    Written so that each regex and cast runs once per value: expressions inside
    CASE branches are not shared by subexpression elimination, so the infinity test
    is arithmetic (``v + v * 0`` is NaN only for an infinite ``v``) rather than a
    second CASE around ``v``.
    """
    s = col_(c)
    if comma_decimal:
        s = F.translate(s, ",", ".")
    value = (F.when(s.rlike(_ASCII_PADDED), s.try_cast("double"))
             .when(s.rlike(_UNICODE_PADDED), ustrip(s).try_cast("double")))
    return F.nanvl(value + value * F.lit(0.0), F.lit(None).cast("double"))


def is_decimal_literal(c, comma_decimal: bool = True) -> Column:
    """True when ``parse_decimal`` would give a value."""
    return parse_decimal(c, comma_decimal).isNotNull()


def int_prefix(c, n: int = 4) -> Column:
    """The first ``n`` characters read as an integer; NULL when they are not one."""
    s = F.substring(col_(c), 1, n)
    return F.when(s.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(s).try_cast("long"))


def first_match(c, pattern: str) -> Column:
    """First match of ``pattern`` in the text, NULL when there is none."""
    return F.regexp_substr(col_(c), F.lit(pattern))


def parse_date_text(c) -> Column:
    """A calendar date written ``YYYY-MM-DD`` or ``DD/MM/YYYY``; NULL otherwise,
    including impossible dates such as ``2021-02-30``."""
    s = col_(c)
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    dmy = F.when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(s, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def parse_hhmm_hour(c) -> Column:
    """The hour of an ``HHMM`` text (``1300`` is 13); NULL when not a valid time."""
    s = col_(c)
    ok = (s.rlike(r"^[0-9]{4}$") & (F.substring(s, 1, 2).cast("int") <= 23)
          & (F.substring(s, 3, 2).cast("int") <= 59))
    return F.when(ok, F.substring(s, 1, 2).cast("int"))


def round_half_away(c, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    Computed as ``round(x * 10^d) / 10^d`` so that the result follows the binary
    value of ``x`` (``1.005`` rounds to ``1.0``) the same way a SQL engine does.
    """
    scale = float(10 ** digits)
    return F.round(col_(c) * F.lit(scale), 0) / F.lit(scale)


def utc_date(instant) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))

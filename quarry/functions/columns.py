"""Column expressions built from Spark's own functions, so they stay inside generated code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII letters, for folding ASCII case only ('É' keeps its case).
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A token is a maximal run of ASCII letters, ASCII digits and characters at or above U+0080.
TOKEN_PATTERN = "[A-Za-z0-9\\x{80}-\\x{10FFFF}]+"

# Password rule codes: 1 = fewer than 8 characters, 2 = no ASCII capital, 3 = no ASCII digit.
PASSWORD_MIN_LENGTH = 8

# Cuts of the ten left-closed rate bins and the bounds reported for the outer bins.
RATE_CUTS = (10, 20, 30, 40, 50, 60, 70, 80, 90)
RATE_BOUNDS = (0, 100)

# Anchor values whose quantiles, with the group maximum, cut the nine colour classes.
ANCHORS = (0, 8)
ANCHOR_BINS = 9


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(col(c), ASCII_UPPER, ASCII_LOWER)


def fold_ascii(text: str) -> str:
    """The same folding applied to a Python string (for query parameters)."""
    return text.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))


def tokens(c) -> Column:
    """Array of tokens of a text column, in order, ASCII-folded; empty for null text."""
    return F.transform(F.regexp_extract_all(F.coalesce(col(c), F.lit("")), F.lit(TOKEN_PATTERN), 0),
                       ascii_lower)


def password_rule_codes(password) -> Column:
    """Ascending codes of the password rules a value fails."""
    pw = col(password)
    return F.array_compact(F.array(
        F.when(F.length(pw) < PASSWORD_MIN_LENGTH, F.lit(1)),
        F.when(~pw.rlike("[A-Z]"), F.lit(2)),
        F.when(~pw.rlike("[0-9]"), F.lit(3)),
    ))


def threshold_bin(x, cuts: Sequence[float] | Column) -> Column:
    """Number of cuts <= x (left-closed bins); null for null x."""
    x = col(x)
    arr = cuts if isinstance(cuts, Column) else F.array(*[F.lit(float(c)) for c in cuts])
    return F.when(x.isNotNull(), F.size(F.filter(arr, lambda t: t <= x)))


def bin_bounds(bin_col, cuts: Sequence[float], bounds=RATE_BOUNDS) -> tuple[Column, Column]:
    """(lower, upper) of a bin: the outer bins are closed by ``bounds``."""
    edges = F.array(*[F.lit(float(v)) for v in (bounds[0], *cuts, bounds[1])])
    b = col(bin_col)
    return F.when(b.isNotNull(), F.element_at(edges, b + 1)), F.when(b.isNotNull(), F.element_at(edges, b + 2))


def anchor_quantile_cuts(group_max, anchors=ANCHORS, bins: int = ANCHOR_BINS) -> Column:
    """Cuts at quantiles k/bins (k = 1..bins-1) of the sorted numbers anchors + [group_max].

    Linear interpolation between neighbours at position h = (n - 1) * k / bins, as chart scales
    compute quantile thresholds.
    """
    values = F.array_sort(F.array(*[F.lit(float(a)) for a in anchors], col(group_max).cast("double")))
    n = len(anchors) + 1
    cuts = []
    for k in range(1, bins):
        h = F.lit(float(n - 1)) * (F.lit(float(k)) / F.lit(float(bins)))
        i = F.floor(h).cast("int")
        lo = F.element_at(values, i + 1)
        hi = F.element_at(values, F.least(i + 2, F.lit(n)))
        cuts.append(lo + (hi - lo) * (h - i))
    return F.array(*cuts)


def percent_label(rate) -> Column:
    """Rate times 100 with two decimals, half away from zero, and '%' ('10.00%')."""
    r = col(rate)
    return F.when(r.isNotNull(), F.format_string("%.2f%%", F.round(r * 100, 2)))


def thousands_label(value) -> Column:
    """Integer with ',' between groups of three digits ('-1,234,567')."""
    v = col(value)
    return F.when(v.isNotNull(), F.format_number(v, 0))


def plain_number(text) -> Column:
    """True when trimmed text is a plain decimal number (no exponent, no separators)."""
    return F.trim(col(text)).rlike("^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\z")


def lenient_long(text) -> Column:
    """Trimmed text read as a bigint when it is a plain integer in range, else null."""
    t = F.trim(col(text))
    return F.when(t.rlike("^[+-]?[0-9]+\\z"), t.try_cast("long"))


def above_threshold(text, threshold: float) -> Column:
    """1 when trimmed text is a number strictly above ``threshold``, 0 when not, null if unreadable.

    Exact decimal comparison; values beyond decimal(38, 18) are compared as doubles.
    """
    t = F.trim(col(text))
    exact = t.try_cast("decimal(38,18)") > F.lit(threshold).cast("decimal(38,18)")
    approx = t.try_cast("double") > F.lit(float(threshold))
    return F.when(plain_number(text), F.coalesce(exact, approx).cast("int"))


def linear_scale(x, lo, hi, r0: float, r1: float) -> Column:
    """Map [lo, hi] to [r0, r1]; a zero-width domain gives the range start."""
    x, lo, hi = col(x), col(lo), col(hi)
    width = hi - lo
    return F.when(width == 0, F.lit(float(r0))).otherwise(
        F.lit(float(r0)) + F.lit(float(r1 - r0)) * ((x - lo) / width))


def sqrt_scale(x, lo, hi, r0: float, r1: float) -> Column:
    """Map [lo, hi] to [r0, r1] by the square root."""
    return linear_scale(F.sqrt(col(x)), F.sqrt(col(lo)), F.sqrt(col(hi)), r0, r1)


def log_scale(x, lo, hi, r0: float, r1: float) -> Column:
    """Map [lo, hi] to [r0, r1] by the logarithm; ``x`` outside counts as the nearer end.

    ``lo`` must be above 0. A domain without width gives the range start.
    """
    lo, hi = col(lo), col(hi)
    inside = F.least(F.greatest(col(x), lo), hi)
    return F.when(hi <= lo, F.lit(float(r0))).otherwise(linear_scale(F.ln(inside), F.ln(lo), F.ln(hi), r0, r1))


def unescape_u4(text) -> Column:
    """Replace literal escapes backslash-u-XXXX by their characters; nothing else changes.

    The text is rebuilt as UTF-16 code units: the plain parts are encoded, each escape gives its
    own four hex digits, and the whole is decoded once. Two escapes that form a surrogate pair give
    one character; half a pair is none and stays as it is.
    """
    t = col(text)
    pair = "\\\\u[Dd][89ABab][0-9A-Fa-f]{2}\\\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"
    esc = pair + "|\\\\u(?![Dd][89A-Fa-f])[0-9A-Fa-f]{4}"
    parts = F.split(t, esc, -1)
    found = F.transform(F.regexp_extract_all(t, F.lit(esc), 0), lambda e: F.replace(e, F.lit("\\u"), F.lit("")))
    codes = F.concat(found, F.array(F.lit("")))
    units = F.zip_with(parts, codes, lambda p, c: F.concat(F.hex(F.encode(p, "UTF-16BE")), c))
    rebuilt = F.decode(F.unhex(F.array_join(units, "")), "UTF-16BE")
    return F.when(t.contains("\\u"), rebuilt).otherwise(t)

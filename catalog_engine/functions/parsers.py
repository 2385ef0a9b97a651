"""Column expressions that type and normalize catalog fields.

Every function returns a ``Column`` built from Spark built-ins, so it runs inside
whole-stage code generation and never leaves the JVM.  ANSI mode is assumed:
casts that may fail use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space plus the four separator controls.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like Python's ``strip``)."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def parse_count(c, remove_commas: bool = True) -> Column:
    """Integer from a count text: commas removed, one or more ASCII digits, fits an int; else NULL."""
    s = _col(c)
    if remove_commas:
        s = F.regexp_replace(s, ",", "")
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("int"))


def parse_score(c) -> Column:
    """Double from a score text with digits and at most one dot ('8.25', '8.', '.5'); else NULL."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]*\.?[0-9]*\z") & s.rlike("[0-9]"), s.try_cast("double"))


def parse_rank(c) -> Column:
    """Integer from a text of ASCII digits only; else NULL."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("int"))


def duration_minutes(c) -> Column:
    """Minutes from a duration text; the first matching form over the whole text wins.

    ``H hr. M min.`` -> 60H+M; ``M min. per ep.`` -> M; ``M min`` or ``M min.``
    optionally followed by a space and more text -> M; ``H hr`` or ``H hr.`` -> 60H;
    ``S sec`` or ``S sec.`` -> S/60 rounded half-up to 2 places.  Case is ignored.
    Anything else (``Unknown``, ``1 hr 30 min``, ``24min``, NULL) gives NULL.
    """
    s = _col(c)
    hr_min = r"(?i)^([0-9]+) hr\. ([0-9]+) min\.\z"
    per_ep = r"(?i)^([0-9]+) min\. per ep\.\z"
    mins = r"(?is)^([0-9]+) min\.?( .*)?\z"
    hrs = r"(?i)^([0-9]+) hr\.?\z"
    secs = r"(?i)^([0-9]+) sec\.?\z"

    def grp(pattern: str, idx: int = 1) -> Column:
        # As a double: no number of digits overflows, and every sensible count is exact.
        return F.regexp_extract(s, pattern, idx).try_cast("double")

    seconds = grp(secs)
    return (
        F.when(s.rlike(hr_min), grp(hr_min) * 60 + grp(hr_min, 2))
        .when(s.rlike(per_ep), grp(per_ep))
        .when(s.rlike(mins), grp(mins))
        .when(s.rlike(hrs), grp(hrs) * 60)
        .when(s.rlike(secs), F.when(seconds < 2**53, F.round(seconds.try_cast("decimal(38,0)") / F.lit(60), 2).cast("double"))
              .otherwise(seconds / 60))
    )


# Age-rating codes tried in this order; a hyphenated rating takes the first code
# it starts with, any other hyphenated rating becomes the fallback.
RATING_PREFIXES = ["G", "PG-13", "R+", "PG", "None"]
RATING_FALLBACK = "R-17+"


def normalize_rating(c, prefixes: list[str] = RATING_PREFIXES, fallback: str = RATING_FALLBACK) -> Column:
    """Shorten ``code - comment`` ratings to their code; values without '-' stay as they are."""
    s = _col(c)
    low = F.lower(s)
    expr = None
    for prefix in prefixes:
        cond = low.startswith(prefix.lower())
        expr = F.when(cond, F.lit(prefix)) if expr is None else expr.when(cond, F.lit(prefix))
    expr = expr.otherwise(F.lit(fallback))
    return F.when(s.contains("-"), expr).otherwise(s)


def release_year(c) -> Column:
    """Last four characters of a premiered text ('Spring 2014' -> '2014'); 'N/A' stays 'N/A'."""
    s = _col(c)
    return F.when(s == "N/A", s).otherwise(F.right(s, F.lit(4)))


def normalize_tags(c) -> Column:
    """Lower-case a tag list and turn its commas into spaces; NULL becomes ''."""
    return F.coalesce(F.translate(F.lower(_col(c)), ",", " "), F.lit(""))


def blank_name(c) -> Column:
    """True when a name is NULL or holds nothing but U+0020 spaces."""
    s = _col(c)
    return s.isNull() | (F.trim(s) == "")


def half_up_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half-up to an integer, for num >= 0 and den > 0, in exact arithmetic.

    Shares and means are computed from integer counts and sums of hundredths
    with this, so that rounding never depends on binary floating point.
    """
    a = (num * 2 + den).cast("decimal(38,0)")
    b = (den * 2).cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def to_hundredths(c) -> Column:
    """A value with at most two decimals as an exact whole number of hundredths; NULL only with more than 28 digits before the point."""
    return (_col(c).try_cast("decimal(30,2)") * 100).cast("decimal(38,0)")

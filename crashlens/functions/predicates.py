"""Column builders and the fixed value lists the crash analyses test against.

All tests are exact: case-sensitive, untrimmed, with SQL three-valued logic, so a NULL
value never matches and ``<>`` / ``NOT IN`` also drop NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence types that count as a valid driving licence.
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Body styles that name no usable style (the last one has two blanks before the bracket).
EXCLUDED_BODY_STYLES = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")

# Ethnicities that record no usable value.
UNAVAILABLE_ETHNICITIES = ("NA", "UNKNOWN", "OTHER")

# Damage levels that describe no real damage.
NON_DAMAGE_LEVELS = ("NA", "NO DAMAGE", "INVALID VALUE")

# Keywords marking an alcohol-related contributing factor.
ALCOHOL_WORDS = ("ALCOHOL", "DRINKING")

# The three contributing-factor columns of a unit.
CONTRIBUTING_FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")

# Damage level that a unit's level must sort above (binary text order).
DAMAGE_LEVEL_BOUND = "DAMAGED 4"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(cols: Iterable[Column | str], words: Iterable[str]) -> Column:
    """True when any column contains any word as a case-sensitive substring.

    A NULL column never matches; the result is NULL only when nothing matched and some
    column was NULL, which filters treat as false.
    """
    tests = [col(c).contains(w) for c in cols for w in words]
    if not tests:
        raise ValueError("contains_any needs at least one column and one word")
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def flag(cond: Column) -> Column:
    """A predicate as a non-NULL boolean (NULL counts as false)."""
    return F.coalesce(cond, F.lit(False))


def has_valid_licence(c: Column | str = "DRVR_LIC_TYPE_ID") -> Column:
    return col(c).isin(*VALID_LICENCE_TYPES)


def alcohol_factor(words: Iterable[str] = ALCOHOL_WORDS) -> Column:
    return contains_any(CONTRIBUTING_FACTOR_COLUMNS, words)


# Whole-number codes: digits with an optional sign.  A code may end in a fraction, which
# is dropped when reading it; only some questions take '98.' for a number too.
CODE_READ_AS_INT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
CODE_NAMED_BY_INT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def lenient_int(c: Column | str, pattern: str = CODE_READ_AS_INT) -> Column:
    """Read a code leniently as a 32-bit integer; NULL for anything else.

    After trimming blanks, an optional sign and digits, optionally followed by '.' and
    any number of digits, is a whole number whose fraction is dropped: ' 98 ', '98.0' and
    '98.' give 98.  '1e2', '0x10', '.5', 'TX' and values outside 32 bits give NULL,
    without failing under ANSI mode.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(pattern), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("int"))


def is_non_numeric(c: Column | str) -> Column:
    """True for codes that are not integers, NULL included.

    Stricter than :func:`lenient_int`: a '.' needs digits after it, so '98.' stays a text.
    """
    return lenient_int(c, CODE_NAMED_BY_INT).isNull()


def above_damage_bound(c: Column | str, bound: str = DAMAGE_LEVEL_BOUND) -> Column:
    """Damage level sorting above the bound and naming real damage."""
    return (col(c) > F.lit(bound)) & ~col(c).isin(*NON_DAMAGE_LEVELS)


def damage_level(c: Column | str) -> Column:
    """Numeric damage level: the whole number after a leading 'DAMAGED ', else NULL."""
    return F.when(
        col(c).rlike(r"^DAMAGED [0-9]+"),
        F.regexp_extract(col(c), r"^DAMAGED ([0-9]+)", 1).try_cast("bigint"),
    )


def no_property_damage(c: Column | str = "DAMAGED_PROPERTY") -> Column:
    """Damaged-property text that records no damage: exactly 'NONE', or containing 'NO DAMAGE'."""
    return (col(c) == "NONE") | col(c).contains("NO DAMAGE")


def normalize_text(c: Column | str) -> Column:
    """Trim white space, collapse internal runs to one blank, upper-case by Unicode rules."""
    collapsed = F.regexp_replace(col(c), r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | $", ""))

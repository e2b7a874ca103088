"""Text predicates and normalisations used for matching and merging.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.functions._cols import as_col

# Every character Python's str.strip() removes: Unicode white space plus the
# ASCII separators 0x1C-0x1F.  Generated from the rule rather than listed.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters (U+0020) only."""
    return F.trim(as_col(c))


def non_blank(c) -> Column:
    """The value itself, untrimmed, unless it is null or only white space."""
    c = as_col(c)
    return F.when(strip_ws(c) != F.lit(""), c)


def has_text(c) -> Column:
    """True when the value holds a character other than white space."""
    return F.coalesce(strip_ws(as_col(c)) != F.lit(""), F.lit(False))


def normalize_key(c) -> Column:
    """Matching key of a name: null read as '', stripped, lower-cased."""
    return F.lower(strip_ws(F.coalesce(as_col(c), F.lit(""))))


def lane_key_part(c) -> Column:
    """One part of the lane merge key: stripped and lower-cased, null as 'none'."""
    return F.coalesce(F.lower(strip_ws(as_col(c).cast("string"))), F.lit("none"))


def lane_merge_key(crossing_name="crossing_name", port_id="port_id",
                   lane_type="lane_type", lane_subtype="lane_subtype") -> Column:
    """Display form of the four-part lane key, such as 'north bridge|1|passenger|fast lanes'."""
    return F.concat_ws(
        "|",
        lane_key_part(crossing_name),
        lane_key_part(port_id),
        lane_key_part(lane_type),
        lane_key_part(lane_subtype),
    )


# A decimal number whose fractional digits, if any, are all zero.
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def coerce_int(c) -> Column:
    """Count text as a nullable whole number.

    '12', ' 7 ' and '3.0' give 12, 7 and 3; a fraction, 'N/A', '' or other
    text gives null, never an error.
    """
    t = strip_ws(as_col(c).cast("string"))
    return F.when(
        t.rlike(_WHOLE_NUMBER),
        F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint"),
    )


def integer_text(c) -> Column:
    """Text read as an integer, surrounding white space ignored; else null."""
    t = strip_ws(as_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def empty_to_null(c) -> Column:
    """An exact empty string becomes null; white-space-only text stays."""
    return F.nullif(as_col(c), F.lit(""))

"""Text rules: code padding, white-space stripping, county-name keys, state codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US state and territory postal codes mapped to their two-digit state FIPS codes
# (50 states, the District of Columbia and Puerto Rico).
STATE_FIPS = {
    "AL": "01", "AK": "02", "AZ": "04", "AR": "05", "CA": "06", "CO": "08",
    "CT": "09", "DE": "10", "DC": "11", "FL": "12", "GA": "13", "HI": "15",
    "ID": "16", "IL": "17", "IN": "18", "IA": "19", "KS": "20", "KY": "21",
    "LA": "22", "ME": "23", "MD": "24", "MA": "25", "MI": "26", "MN": "27",
    "MS": "28", "MO": "29", "MT": "30", "NE": "31", "NV": "32", "NH": "33",
    "NJ": "34", "NM": "35", "NY": "36", "NC": "37", "ND": "38", "OH": "39",
    "OK": "40", "OR": "41", "PA": "42", "RI": "44", "SC": "45", "SD": "46",
    "TN": "47", "TX": "48", "UT": "49", "VT": "50", "VA": "51", "WA": "53",
    "WV": "54", "WI": "55", "WY": "56", "PR": "72",
}

# Generic county-equivalent words deleted from a county name, as substrings and
# in this order (so "city and borough" is already broken up by "borough").
COUNTY_WORDS = ("county", "parish", "borough", "municipality",
                "census area", "city and borough", "planning region")

FIPS_PREFIX = "FIPS:"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pad_code(col: str | Column, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters; longer text is kept whole."""
    c = _c(col)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), F.lit("0"))


def strip_all_space(col: str | Column) -> Column:
    """Remove every white-space character (Unicode aware, not only ASCII)."""
    return F.regexp_replace(_c(col), r"(?U)\s+", "")


def trim_space(col: str | Column) -> Column:
    """Remove white space at both ends (Unicode aware)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+\z", "")


def platform_key(col: str | Column) -> Column:
    """Registry platform text with white space removed, lower-cased."""
    return F.lower(strip_all_space(col))


def county_name_key(col: str | Column) -> Column:
    """Comparison key of a county name.

    Lower-case; whole words 'saint' and 'ste' become 'st'; the generic words of
    COUNTY_WORDS are deleted as substrings in order; only a-z and 0-9 remain.
    'St. Lucie' and 'Saint Lucie County' both give 'stlucie'.
    """
    s = F.lower(_c(col))
    s = F.regexp_replace(s, r"(?U)\bsaint\b", "st")
    s = F.regexp_replace(s, r"(?U)\bste\b", "st")
    for word in COUNTY_WORDS:
        s = F.replace(s, F.lit(word), F.lit(""))
    return F.regexp_replace(s, r"[^a-z0-9]", "")


def state_fp_of(col: str | Column) -> Column:
    """State text to a two-digit state FIPS code, or null.

    White space is removed and the text upper-cased; a postal code maps through
    STATE_FIPS, digits are padded to two characters, anything else is null.
    """
    s = F.upper(strip_all_space(col))
    lookup = F.create_map(*[F.lit(x) for kv in STATE_FIPS.items() for x in kv])
    return (F.when(s.rlike(r"^[0-9]+$"), pad_code(s, 2))
            .otherwise(F.try_element_at(lookup, s)))


def has_fips_prefix(col: str | Column) -> Column:
    """area_name carries a county code ('FIPS:' prefix, case-sensitive)."""
    return F.coalesce(_c(col).startswith(FIPS_PREFIX), F.lit(False))


def fips_from_area(col: str | Column) -> Column:
    """The padded county code after the 'FIPS:' prefix (not validated)."""
    return pad_code(F.substring(_c(col), len(FIPS_PREFIX) + 1, 1 << 30), 5)

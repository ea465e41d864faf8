"""Text expressions: Unicode white space, name keys and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, written so that the same
# class works in Java regular expressions and in RE2.
UNICODE_SPACE = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Administrative tokens deleted from lower-cased district names, in this order.
NAME_KEY_TOKENS = ("powiat ", "m. st. ", "m. ")

# Capitalised district prefixes deleted for display, in this order.
DISTRICT_LABEL_PREFIXES = ("Powiat m. st. ", "Powiat m. ", "Powiat ")


def strip_unicode_space(col: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's trim only removes blanks)."""
    return F.regexp_replace(col, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def remove_unicode_space(col: Column) -> Column:
    """Delete every Unicode white space character, including U+00A0 and U+202F."""
    return F.regexp_replace(col, f"{UNICODE_SPACE}+", "")


def delete_all(col: Column, tokens: tuple[str, ...]) -> Column:
    """Delete every occurrence of each token, one token after the other."""
    for token in tokens:
        col = F.replace(col, F.lit(token), F.lit(""))
    return col


def name_key(col: Column) -> Column:
    """Matching key of a district name.

    Lower-cases, deletes 'powiat ', 'm. st. ' and 'm. ' anywhere, then trims
    Unicode white space. Diacritics stay; a missing name gives ''.
    """
    return strip_unicode_space(delete_all(F.lower(F.coalesce(col, F.lit(""))), NAME_KEY_TOKENS))


def district_label(col: Column) -> Column:
    """District name without its administrative prefix, case kept."""
    return delete_all(col, DISTRICT_LABEL_PREFIXES)


def capitalize_first(col: Column) -> Column:
    """Upper-case the first character and lower-case the rest ('zielona gora' -> 'Zielona gora')."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def is_upper_case_name(col: Column) -> Column:
    """True when the text has a cased letter and equals its own upper-case form."""
    return (col == F.upper(col)) & (col != F.lower(col))

"""Text normalization for matching names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careroll.functions.columns import ColumnOrName

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing Unicode whitespace (``trim`` only removes spaces)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def name_key(name: ColumnOrName) -> Column:
    """Trim and lowercase a place name for use as a join key across sources."""
    return F.lower(strip(name))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def plain_words(text: ColumnOrName) -> Column:
    """Uppercase, collapse each run of characters outside ``[A-Z0-9]`` to one space, and trim."""
    return F.trim(F.regexp_replace(F.upper(text), "[^A-Z0-9]+", " "))


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize text in any script into uppercase words. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.upper(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def extract_trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams, or an empty array for fewer than three characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")

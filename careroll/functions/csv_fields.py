"""Expressions for parsing RFC 4180 CSV records stored as strings, one record per row.

``from_csv`` requires one schema for all rows and does not report a record's field count. These
expressions parse each record without a schema, so one scan can read files with different headers.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from careroll.functions.text import matches_fully

# Common null markers from spreadsheets and statistics tools, matched against the entire field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
EMPTY_TOKENS = ("",)

# Possessive quantifiers keep matching time linear and stack depth constant for any field length.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
QUOTED_FIELD = f'"{QUOTED_TEXT}"'


def _all_fields_match(record: Column, field_pattern: str) -> Column:
    return matches_fully(record, f"(?:{field_pattern})(?:,(?:{field_pattern}))*+")


def is_well_formed(record: Column) -> Column:
    """Check that each field either has no quotes or is fully quoted with inner quotes doubled."""
    return ~record.contains('"') | _all_fields_match(record, f'{QUOTED_FIELD}|[^",]*+')


def is_complete_record(record: Column) -> Column:
    """Check that a CSV reader would parse the string as exactly one newline-delimited record."""
    is_unquoted_line = ~record.contains('"') & ~record.contains("\n")
    return is_unquoted_line | _all_fields_match(record, rf'{QUOTED_FIELD}|[^",\n]*+')


def _split_escaped_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes but leaving inner quotes escaped."""
    field_pattern = f'"?((?<="){QUOTED_TEXT}(?=",)|(?<!")[^,]*+)"?,'
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(field_pattern), 1)
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def split_record(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields.

    A field with malformed quoting ends at the next comma.
    """

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(matches_fully(field, QUOTED_FIELD), inner).otherwise(field)

    # Higher-order functions are slow, so only use one for the few records with escaped quotes.
    field_pattern = F.lit(f"({QUOTED_FIELD}|[^,]*+),")
    unescaped = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), field_pattern, 1), unquote
    )
    return F.when(record.contains('""'), unescaped).otherwise(
        _split_escaped_fields(record)
    )


def field_count(record: Column) -> Column:
    """Count the fields in a record. A trailing comma adds an empty field."""
    return F.size(_split_escaped_fields(record))


def null_if_missing(value: Column, missing_tokens: Sequence[str]) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return F.when(~value.isin(*missing_tokens), value)

"""Normalization of postal codes, phone numbers and National Provider Identifiers (NPIs).

Unless noted otherwise, each function returns null for invalid input and all-zero placeholders.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careroll.functions.columns import ColumnOrName
from careroll.functions.text import extract_digits


def _null_if_all_zeros(digits: Column) -> Column:
    return F.when(digits.rlike("[1-9]"), digits)


def zip5(postal_code: ColumnOrName) -> Column:
    """Normalize a ZIP code to five digits.

    Drops the ZIP+4 suffix and restores a leading zero lost in a numeric cast.
    """
    zip_code = F.regexp_extract(
        F.trim(postal_code), r"\A([0-9]{4,5})(?:-[0-9]{4})?\z", 1
    )
    return _null_if_all_zeros(F.lpad(zip_code, 5, "0"))


def phone10(phone: ColumnOrName) -> Column:
    """Normalize a phone number to ten digits, dropping punctuation, country code and extension."""
    digits = extract_digits(F.regexp_extract(phone, r"\A[^xX]*", 0))
    return _null_if_all_zeros(F.regexp_extract(digits, r"\A1?([0-9]{10})\z", 1))


def npi10(provider_number: ColumnOrName) -> Column:
    """Normalize an NPI to ten digits, dropping any trailing ``.0`` left by a float conversion."""
    return _null_if_all_zeros(
        F.regexp_extract(F.trim(provider_number), r"\A([0-9]{10})(?:\.0)?\z", 1)
    )


def parse_ten_digit_number(text: ColumnOrName) -> Column:
    """Parse a string's digits as a long if there are exactly ten, without attempting repairs."""
    digits = extract_digits(text)
    return F.nullif(F.when(F.length(digits) == 10, digits).try_cast("long"), F.lit(0))


def postal_area(postal_code: ColumnOrName) -> Column:
    """Extract the digits before any hyphen, preserving leading zeros and all-zero codes."""
    return F.nullif(
        F.regexp_extract(postal_code, r"\A *([0-9]+) *(?:-|\z)", 1), F.lit("")
    )

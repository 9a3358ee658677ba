"""Text normalization that is independent of locale and Unicode version."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    substring_index,
    transform,
    translate,
    trim,
    when,
)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def trim_and_lowercase(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    return null_if_empty(
        translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)
    )


def collapse_spaces(text: Column) -> Column:
    """Collapse whitespace runs to single spaces and trim, returning null if the result is empty."""
    return null_if_empty(trim(regexp_replace(text, r"[ \t\r\n]+", " ")))


def email_domain(email: Column) -> Column:
    """Extract the trimmed, lowercased domain after the last ``@``, or null if there is none."""
    return when(
        email.contains("@"), trim_and_lowercase(substring_index(email, "@", -1))
    )


def extract_phone_digits(phones: Column) -> Column:
    """Strip non-digit characters from each phone number in an array and drop empty results."""
    digits = transform(phones, lambda phone: regexp_replace(phone, "[^0-9]+", ""))
    return F.filter(digits, lambda number: number != "")

"""Predicates and normalization functions for user-entered and machine-generated text."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    when,
)


def has_text(text: Column | str) -> Column:
    """Return whether ``text`` is non-empty, counting whitespace as text. False for null."""
    return coalesce(text, lit("")) != ""


def any_non_empty(columns: Iterable[Column | str]) -> Column:
    """Return whether any of ``columns`` is a non-empty string. Never null."""
    return reduce(operator.or_, map(has_text, columns))


def all_blank(columns: Iterable[Column | str]) -> Column:
    """Return whether all ``columns`` are null or empty. Never null."""
    return ~any_non_empty(columns)


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null so that counts and joins ignore them."""
    return nullif(text, lit(""))


def is_ascii(text: Column | str) -> Column:
    """Return whether every character is ASCII."""
    return octet_length(text) == length(text)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii(text), lower(text)).otherwise(translated)


def trimmed_if_listed(text: Column, allowed: Iterable[str]) -> Column:
    """Trim Unicode whitespace and return the result if it is in ``allowed``, otherwise null.

    An empty string means unset and passes through unchanged; whitespace-only text becomes null.
    """
    choices = "|".join(rf"\Q{choice}\E" for choice in allowed)
    padding = r"\p{IsWhite_Space}*+"
    matched = blank_to_null(
        regexp_extract(text, rf"\A{padding}({choices}){padding}\z", 1)
    )
    return when(text == "", text).otherwise(matched)


def phone_digits(phone: Column | str) -> Column:
    """Normalize a phone number to its digits, without country code 1. Null if it has no digits."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return blank_to_null(regexp_replace(digits, r"\A1(?=[0-9]{10}\z)", ""))


def mailbox(email: Column | str) -> Column:
    """Trim and lowercase an email address. Null if the result is empty."""
    return blank_to_null(lower(trim(email)))


def address_key(address: Column | str) -> Column:
    """Build an address match key by normalizing case, whitespace and punctuation."""
    return trim(regexp_replace(lower(address), r"[ \t\r\n.,#]+", " "))


def house_number(address: Column | str) -> Column:
    """Extract the leading digits of an address, or null if there are none."""
    return blank_to_null(regexp_extract(address, r"\A[0-9]+", 0))


def postal_area(postal_code: Column | str) -> Column:
    """Return the first five characters of a postal code, dropping any ZIP+4 suffix."""
    return substring(postal_code, 1, 5)


def mask_numbers(text: Column | str, mask: str) -> Column:
    """Replace each ASCII alphanumeric token containing a digit, such as an id, with ``mask``."""
    return regexp_replace(text, "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", mask)


def message_signature(text: Column | str) -> Column:
    """Mask numbers and ids in a log message's first line and normalize its case and whitespace."""
    masked = mask_numbers(substring_index(text, "\n", 1), "#")
    return trim(regexp_replace(ascii_lower(masked), r"[ \t]+", " "))


def natural_sort_key(name: Column | str) -> Column:
    """Build a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    padded = regexp_replace(name, "[0-9]+", "0" * 20 + "$0")
    return regexp_replace(padded, "0*([0-9]{20,})", "$1")

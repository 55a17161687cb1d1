"""Data quality checks as boolean columns. Checks never return null: a null input returns false."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, btrim, coalesce, lit

# The formats and bounds that the shop accepts.
EMAIL_PATTERN = r"[A-Za-z0-9._&%+-]+@[A-Za-z0-9.-]+\.com"
CUSTOMER_PHONE_PATTERN = r"044-\d{11}"
SELLER_PHONE_PATTERN = r"44-\d{11}"
CARD_NUMBER_PATTERN = r"\d{16}"
LETTERS_PATTERN = r"[A-Za-z]+"
ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
PROMOTION_CODE_PATTERN = r"[A-Z]{2}\d{2}"
POSTCODE_PATTERN = r".{3} .{3}"
LOWEST_MULTIPLIER = Decimal("0.1")
HIGHEST_MULTIPLIER = Decimal("1.0")
SHIPMENT_STATUSES = ("In-Transit", "Shipped", "Delivered", "Out for Delivery")

WHITESPACE = " \t\r\n"


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def contains_pattern(value: Column, pattern: str) -> Column:
    """Check that the regex matches anywhere in the value."""
    return is_true(value.rlike(pattern))


def matches(value: Column, pattern: str) -> Column:
    """Check that the regex matches the entire value, so an extra trailing newline fails."""
    return contains_pattern(value, rf"(?s)\A(?:{pattern})\z")


def strip_white_space(value: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(value, lit(WHITESPACE))


def is_known(value: Column) -> Column:
    """Check that a value of any type is not null."""
    return value.isNotNull()


def is_present(value: Column) -> Column:
    """Check that the value is not null, empty or whitespace-only."""
    return is_true(strip_white_space(value) != "")


def all_present(*values: Column) -> Column:
    """Check that none of the values is null, empty or whitespace-only."""
    return array_min(array(*map(is_present, values)))


def is_email(value: Column) -> Column:
    """Check that the value is an email address ending in lowercase ``.com``."""
    return matches(value, EMAIL_PATTERN)


def is_customer_phone(value: Column) -> Column:
    """Check that the value is ``044-`` followed by 11 digits."""
    return matches(value, CUSTOMER_PHONE_PATTERN)


def is_seller_phone(value: Column) -> Column:
    """Check that the value is ``44-`` followed by 11 digits."""
    return matches(value, SELLER_PHONE_PATTERN)


def is_card_number(value: Column) -> Column:
    """Check that the value is 16 digits. The checksum is not validated."""
    return matches(value, CARD_NUMBER_PATTERN)


def is_alphabetic(value: Column) -> Column:
    """Check that the value is non-empty and contains only ASCII letters."""
    return matches(value, LETTERS_PATTERN)


def has_iso_date_shape(value: Column) -> Column:
    """Check that the value is formatted as ``yyyy-MM-dd``. It need not be a valid date."""
    return matches(value, ISO_DATE_PATTERN)


def has_promotion_code(value: Column) -> Column:
    """Check that the value contains two uppercase letters immediately followed by two digits."""
    return contains_pattern(value, PROMOTION_CODE_PATTERN)


def is_postcode(value: Column) -> Column:
    """Check that the value is two groups of any three characters, separated by a space."""
    return matches(value, POSTCODE_PATTERN)


def in_range(value: Column, low: int | Decimal, high: int | Decimal) -> Column:
    """Check that the value is between ``low`` and ``high``, inclusive."""
    return is_true(value.between(low, high))


def is_discount(value: Column) -> Column:
    """Check that the value is a price multiplier giving a discount of 0% to 90%."""
    return in_range(value, LOWEST_MULTIPLIER, HIGHEST_MULTIPLIER)


def at_most(value: Column, high: int | Decimal) -> Column:
    """Check that the value does not exceed ``high``. There is no lower bound."""
    return is_true(value <= high)


def shorter_than(value: Column, length: int) -> Column:
    """Check that the value has fewer than ``length`` code points."""
    return is_true(F.length(value) < length)


def is_one_of(value: Column, allowed: Sequence[str]) -> Column:
    """Check that the value exactly matches one of the allowed values."""
    return is_true(value.isin(*allowed))

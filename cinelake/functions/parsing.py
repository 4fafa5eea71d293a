"""Typed readings of the delivered text columns.

The deliveries are all text.  Each reader here accepts exactly the documented
form and yields null for anything else; ``try_cast`` keeps the work JVM-side and
safe under ANSI mode, and a regular expression gate first rejects forms that
Java's number parser would otherwise accept (``12d``, hex floats, ...).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain unsigned digit string: the only accepted form of a film id.
DIGITS = r"\A[0-9]+\z"
# Optional sign and surrounding white space around digits: a credits id.
SIGNED_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
# Decimal text with optional sign, fraction and exponent, or NaN / Infinity.
# Digits come first: '.5' is not an amount.
DECIMAL_NUMBER = (
    r"^\s*[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?\s*$"
    r"|^\s*[+-]?(?:NaN|Infinity)\s*$"
)
# A calendar date written exactly yyyy-MM-dd.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_digit_id(text: Column) -> Column:
    """True for a non-null, non-empty string of ASCII digits."""
    return text.isNotNull() & text.rlike(DIGITS)


def as_long_id(text: Column) -> Column:
    """64-bit id from a digit string; null when it overflows.  '00123' -> 123."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def as_signed_long(text: Column) -> Column:
    """64-bit integer from signed, optionally padded digits; otherwise null."""
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("bigint"))


def as_amount(text: Column) -> Column:
    """Double from decimal text (NaN and Infinity included); otherwise null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def as_release_date(text: Column) -> Column:
    """Date from exact yyyy-MM-dd text naming a real calendar day; otherwise null."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def is_real_amount_above(amount: Column, minimum: float) -> Column:
    """Non-null, finite and strictly above ``minimum``.

    Spark orders NaN above every number, so the upper bound is explicit.
    """
    return amount.isNotNull() & (amount > F.lit(float(minimum))) & (amount < F.lit(float("inf")))

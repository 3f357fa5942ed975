"""Column expressions that turn the shop app's free text into typed values.

Every business column in silver is text exactly as the app exported it, so
amounts, dates and quantities arrive in several spellings.  These helpers are
plain Catalyst expressions: they stay inside whole-stage codegen and never
raise on bad input (ANSI mode is on, so only ``try_`` conversions are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, digits, optionally a point and one or two decimals.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
MONEY_TYPE = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def money_text(c) -> Column:
    """Normalised money text: trimmed, one leading rupee sign and all commas dropped."""
    t = strip_ws(c)
    t = F.regexp_replace(t, "^₹", "")
    return F.regexp_replace(t, ",", "")


def money(c) -> Column:
    """Parse an amount such as ``1,234.00``, `` 120.50 `` or ``₹120`` to decimal(18,2).

    Anything else (``NA``, ``12.345``, empty) gives null.
    """
    t = money_text(c)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY_TYPE))


def is_clean_money(c) -> Column:
    """True when the raw text already is a plain amount with nothing to fix."""
    return _col(c).rlike(MONEY_PATTERN) & _col(c).try_cast(MONEY_TYPE).isNotNull()


def day(c) -> Column:
    """Parse a date written ``yyyy-MM-dd[ HH:mm:ss]`` or ``dd/MM/yyyy``; invalid gives null."""
    t = strip_ws(c)
    return F.coalesce(
        F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"),
        F.try_to_date(t, "dd/MM/yyyy"),
    )


def qty(c) -> Column:
    """A quantity as a double, or null when the trimmed text is not a decimal number (``NaN`` and ``5d`` aren't)."""
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole(c) -> Column:
    """A whole number (bigint) from trimmed text, or null."""
    t = strip_ws(c)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def norm_lower(c) -> Column:
    """Trimmed and lower-cased label, e.g. payment modes and categories."""
    return F.lower(strip_ws(c))


def mobile_key(c) -> Column:
    """Digits of a phone number, without a leading 91 country code; null unless 10 digits."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    k = F.when((F.length(digits) == 12) & digits.startswith("91"), F.substring(digits, 3, 10)).otherwise(digits)
    return F.when(F.length(k) == 10, k)


def credit_sign(entry_type) -> Column:
    """+1 for a credit (``credit``/``naave``), -1 for a payment (``payment``/``jama``), else null."""
    t = norm_lower(entry_type)
    return F.when(t.isin("credit", "naave"), F.lit(1)).when(t.isin("payment", "jama"), F.lit(-1))

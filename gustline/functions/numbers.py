"""Reading text to numbers.

Measurements travel as text. A reading counts as a number only when its text,
trimmed of surrounding spaces, is a plain decimal: optional sign, digits,
optional fraction and optional exponent. Spark's own float cast would also
accept NaN, Infinity and suffixes such as 1.5f, so the text is checked first.
The number is then rounded to a 32-bit float, as the reports always did.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text) -> Column:
    """True when the text is a plain decimal once trimmed; null for null text."""
    return F.trim(_col(text)).rlike(PLAIN_DECIMAL)


def reading_number(text) -> Column:
    """The reading as a 32-bit float, or null when the text is not a number."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("float"))


def finite_number(text) -> Column:
    """`reading_number`, but null also where the number is too large for a 32-bit float."""
    number = reading_number(text)
    return F.when(F.abs(number) < float("inf"), number)


def is_unreadable(text) -> Column:
    """True for non-null text that is not a number (n/a, NaN, 1,5, ...)."""
    c = _col(text)
    return c.isNotNull() & ~F.coalesce(is_number_text(c), F.lit(False))

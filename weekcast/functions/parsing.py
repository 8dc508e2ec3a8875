"""Parsing of the raw text columns of delivered order files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order days are written year/month/day, month and day with or without a
# leading zero (2016/1/4, 2016/01/04).
ORDER_DATE_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"

# A quantity, once its parentheses are removed and blanks trimmed, is an
# optionally negative run of decimal digits.
QUANTITY_PATTERN = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(text: Column | str) -> Column:
    """Order day text to a date; null when missing or not a real calendar day.

    The text is split into year, month and day and checked against the
    calendar before ``make_date`` runs, so invalid days never go through a
    failing date parse (which is far slower than arithmetic).
    """
    text = _col(text)
    parts = F.split(text, "/")
    year, month, day = (F.get(parts, F.lit(i)).try_cast("int") for i in range(3))
    first_of_month = F.make_date(year, month, F.lit(1))
    plausible = text.rlike(ORDER_DATE_PATTERN) & (year >= 1) & month.between(1, 12) & (day >= 1)
    return F.when(plausible, F.when(day <= F.dayofmonth(F.last_day(first_of_month)),
                                    F.make_date(year, month, day)))


# White space trimmed around a quantity: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def clean_quantity_text(text: Column | str) -> Column:
    """Remove every parenthesis and the surrounding white space."""
    stripped = F.translate(_col(text), "()", "")
    return F.btrim(stripped, F.lit(WHITE_SPACE))


def parse_quantity(text: Column | str) -> Column:
    """Quantity text to a 64-bit integer.

    Parentheses are plain wrappers: ``(50)`` is +50. Anything that is not an
    optionally negative integer, or that overflows 64 bits, gives null.
    """
    cleaned = clean_quantity_text(text)
    return F.when(cleaned.rlike(QUANTITY_PATTERN), cleaned.try_cast("bigint"))


def product_id(code: Column | str) -> Column:
    """The integer after the first ``_`` of a product code (``Product_0965`` is 965).

    Null when there is no second ``_``-separated token or it is not an integer.
    """
    token = F.split_part(_col(code), F.lit("_"), F.lit(2))
    return F.when(token.rlike(r"^-?[0-9]+$"), token.try_cast("int"))

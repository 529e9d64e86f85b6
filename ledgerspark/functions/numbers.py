"""Reading numbers typed by people: workbook cells and JSON fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import strip_ws

# A plain decimal number: optional sign, digits, optional '.' and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

MONEY = "decimal(10,2)"


def read_decimal(c: Column | str, type_: str = MONEY) -> Column:
    """A plain decimal number read into ``type_``; NULL when unreadable or too large."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast(type_))


def is_number(c: Column | str) -> Column:
    """Whether the text is a plain decimal number of any size; NULL for NULL."""
    return strip_ws(c).rlike(PLAIN_NUMBER)


def read_truncated_int(c: Column | str) -> Column:
    """A plain decimal number truncated toward zero ('2.9' gives 2); NULL if unreadable."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("decimal(38,10)").try_cast("int"))


def read_int(c: Column | str, type_: str = "int") -> Column:
    """An integer with no fraction; NULL if unreadable."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast(type_))


def read_id(c: Column | str) -> Column:
    """A record id sent as text, white space stripped."""
    return read_int(c, "bigint")


def line_total(price: Column, quantity: Column, shipping: Column | None = None) -> Column:
    """price × quantity (+ shipping) stored to two places; NULL on overflow."""
    total = price * quantity
    if shipping is not None:
        total = total + shipping
    return total.try_cast(MONEY)


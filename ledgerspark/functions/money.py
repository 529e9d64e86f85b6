"""Rupiah formatting as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import col_


def format_rupiah(c: Column | str) -> Column:
    """Truncate toward zero, group thousands with '.'; NULL gives ''.

    1999.99 gives '1.999'. The cast to long truncates; format_number alone
    would round.
    """
    return F.coalesce(F.translate(F.format_number(col_(c).cast("long"), 0), ",", "."), F.lit(""))


def format_amount(c: Column | str) -> Column:
    """'Rp ' with '.' grouping, ',' decimals and at most three decimals, no trailing zeros.

    12500.50 gives 'Rp 12.500,5'.
    """
    body = F.translate(F.call_function("format_number", col_(c), F.lit("#,##0.###")), ",.", ".,")
    return F.concat(F.lit("Rp "), body)

"""Price column functions: European price text, discounts, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import _col

# A decimal number after dots were dropped and commas became points:
# digits with at most one point, a leading or trailing point allowed.
_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_price_eu(c: Column | str, mode: str = "eu") -> Column:
    """Read European price text as a double.

    Takes the leftmost run of digits, dots and commas. In ``mode="eu"`` every
    dot is a thousands mark and a comma the decimal mark ('1.299,99 €' ->
    1299.99, '1299.99' -> 129999.0). In ``mode="auto"`` a run with no comma
    whose only dot is followed by one or two digits keeps that dot as the
    decimal point. Blank, 'nan' and unreadable text give null.
    """
    # White space never belongs to the run, so the text is not stripped
    # first; null, blank and 'nan' text give an empty run, which the
    # decimal check rejects. Each piece appears once in the expression,
    # because a filter on the result inlines it without sharing parts.
    run = F.regexp_extract(_col(c), r"[0-9.,]+", 0)
    eu = F.translate(run, ",.", ".")
    if mode == "auto":
        dotted = (~run.contains(",")) & run.rlike(r"^[0-9]*\.[0-9]{1,2}$")
        num = F.when(dotted, run).otherwise(eu)
    elif mode == "eu":
        num = eu
    else:
        raise ValueError(f"unknown price mode {mode!r}")
    return F.when(num.rlike(_DECIMAL), num.try_cast("double"))


def discount_pct(current: Column | str, original: Column | str, strict: bool = False) -> Column:
    """Discount percentage, rounded to 2 decimals.

    Null when a price is missing, the original is 0 or less, or the original
    is below the current price (``strict=True``: not strictly above it).
    Equal prices give 0.0 unless ``strict``.
    """
    a, o = _col(current), _col(original)
    not_real = (o < a) if not strict else (o <= a)
    return (
        F.when(a.isNull() | o.isNull() | (o <= 0) | not_real, F.lit(None).cast("double"))
        .otherwise(F.round((o - a) / o * 100, 2))
    )


def format_price_eu(c: Column | str) -> Column:
    """Two decimals, comma decimal mark, no thousands mark, then '€'; null gives ''.

    The text is built from whole cents so it always reads back to the same cents.
    """
    cents = F.round(_col(c) * 100).cast("long")
    whole = F.floor(F.abs(cents) / 100).cast("long")
    frac = F.lpad((F.abs(cents) % 100).cast("string"), 2, "0")
    sign = F.when(cents < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(_col(c).isNull(), F.lit("")).otherwise(
        F.concat(sign, whole.cast("string"), F.lit(","), frac, F.lit("€"))
    )


def discount_label(pct: Column | str) -> Column:
    """'-N%' with N the truncated discount when above 0, else ''."""
    p = _col(pct)
    return F.when(p > 0, F.concat(F.lit("-"), p.cast("long").cast("string"), F.lit("%"))).otherwise(F.lit(""))

"""Exact integer arithmetic and small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_share(total: str, part: str, whole: str) -> Column:
    """round_half_even(total * part / whole), exact, in long arithmetic.

    Arguments are SQL expressions (usually column names) with
    ``0 <= part <= whole`` and ``whole >= 1``.  The product total * part is never
    formed, so it cannot overflow: with total = q * whole + r,
    total * part / whole = q * part + (r * part) / whole and r < whole.
    """
    t, p, w = total, part, whole
    base = f"(({t} div {w}) * {p} + ((({t}) % {w}) * {p}) div {w})"
    rem = f"(((({t}) % {w}) * {p}) % {w})"
    bump = f"CASE WHEN 2 * {rem} > {w} OR (2 * {rem} = {w} AND {base} % 2 = 1) THEN 1 ELSE 0 END"
    return F.expr(f"CAST({base} + {bump} AS BIGINT)")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL unless the denominator is positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def readable_bytes(col: Column) -> Column:
    """Binary-unit size text with two decimals, e.g. '1.50 MiB'."""
    units = ["B", "KiB", "MiB", "GiB", "TiB"]
    x = col.cast("double")
    return _scaled_text(x, units, 1024)


def readable_bits(col: Column) -> Column:
    """Decimal-unit bit-rate text with two decimals, e.g. '12.30 Mbps'."""
    units = ["bps", "Kbps", "Mbps", "Gbps", "Tbps"]
    x = col.cast("double")
    return _scaled_text(x, units, 1000)


def _scaled_text(x: Column, units: list[str], base: int) -> Column:
    expr = F.format_string("%.2f " + units[0], F.bround(x, 2))
    for i, unit in enumerate(units[1:], start=1):
        step = float(base**i)
        expr = F.when(x >= step, F.format_string("%.2f " + unit, F.bround(x / step, 2))).otherwise(expr)
    return expr

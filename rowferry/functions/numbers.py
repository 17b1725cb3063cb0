"""Exact arithmetic for cases where floating point would round ties incorrectly."""

from __future__ import annotations


def mul_div_half_even(amount: str, factor: int, divisor: str) -> str:
    """Compute `amount * factor / divisor` for non-negative integers, rounded to the nearest integer.

    Ties round to even. A zero or null divisor yields null.
    """
    doubled_numerator = f"(CAST({amount} AS decimal(19, 0)) * {2 * factor}BD)"
    denominator = f"CAST({divisor} AS decimal(24, 0))"
    half_up = f"(({doubled_numerator} + {denominator}) div (2 * {denominator}))"
    return f"IF({divisor} > 0, {half_up} - IF({doubled_numerator} % (4 * {denominator}) = {denominator}, 1, 0), NULL)"


def cents_after_float32(amount: str) -> str:
    """Convert an amount to cents after a float32 round trip, rounding ties away from zero.

    A 24-bit significand multiplied by 100 fits in a double, so scaling to cents loses no further precision.
    """
    float32_value = f"double(float(double({amount})))"
    return (
        f"(bigint(signum({float32_value})) * floor(abs({float32_value}) * 100D + 0.5D))"
    )

"""SQL expression builders for numeric values."""

from riskloom.functions.sql import case, literal
from riskloom.functions.text import matches, strip

# Number formats accepted in files and requests: no plus sign, exponent or surrounding whitespace.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def decimal_from_text(text: str) -> str:
    """Parse a plain decimal string as a double, returning null for any other format."""
    return f"if({matches(text, DECIMAL_PATTERN)}, try_cast({text} AS double), NULL)"


def integer_from_text(text: str) -> str:
    """Parse ASCII digits as a bigint, allowing a sign and surrounding whitespace. Other input yields null."""
    stripped = strip(text)
    return (
        f"if({matches(stripped, '[+-]?[0-9]+')}, try_cast({stripped} AS bigint), NULL)"
    )


def truncate_to_bigint(expr: str) -> str:
    """Truncate a double toward zero. Return null on bigint overflow, including 2^63, which a plain cast accepts."""
    return f"if({expr} < {literal(2.0**63)}, try_cast({expr} AS bigint), NULL)"


def format_integer_part(expr: str) -> str:
    """Format the integer part of a double without scientific notation, e.g. ``904.0`` as ``'904'``."""
    overflow_fallback = f"if(isnotnull({expr}), format_string('%.0f', {expr}), NULL)"
    return f"coalesce(string({truncate_to_bigint(expr)}), {overflow_fallback})"


def clip(expr: str, lower: float | None, upper: float | None) -> str:
    """Clip a value to ``[lower, upper]``, preserving nulls. A bound of ``None`` means unbounded."""
    bounds = [
        (op, literal(bound))
        for op, bound in (("<", lower), (">", upper))
        if bound is not None
    ]
    return case(((f"{expr} {op} {bound}", bound) for op, bound in bounds), expr)


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide two expressions, returning 0 if the divisor is zero or either operand is null."""
    return f"coalesce(try_divide({dividend}, {divisor}), 0D)"


def equal_width_bin(
    expr: str, lower: float, upper: float, num_bins: int, tolerance: float = 0.0
) -> str:
    """Return the value's zero-based bin index among ``num_bins`` equal-width bins over ``[lower, upper]``.

    The last bin includes ``upper``. If the bounds are equal, all values go to bin 0. ``tolerance``
    prevents floating-point error from moving computed values on a bin edge into the previous bin.
    """
    if lower == upper:
        return f"if(isnotnull({expr}), 0, NULL)"
    position = f"{num_bins} * ({expr} - {literal(lower)}) / {literal(upper - lower)} + {literal(tolerance)}"
    return f"if(isnotnull({expr}), int(least(floor({position}), {num_bins - 1})), NULL)"

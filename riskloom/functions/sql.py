"""Safe quoting for generated Spark SQL expressions.

Row-level logic in this library is built as SQL strings. Fitted models expand to hundreds of terms,
and a string is sent to the JVM in one call, whereas a ``Column`` tree needs several calls per term.
All column names are quoted with :func:`ident` and all values with :func:`literal`.
"""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from numbers import Integral, Real

# "$" is escaped because Spark substitutes ${...} variables before it parses an expression.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def ident(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def idents(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(ident, names))


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal, recursing into lists and dicts. Doubles keep full precision."""
    match value:
        case None:
            return "NULL"
        case bool():
            return "true" if value else "false"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case Integral():
            return f"({value}L)"
        case Real():
            return (
                f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
            )
        case Decimal():
            return f"({value}BD)"
        case datetime():
            return f"TIMESTAMP '{value.astimezone().isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case Mapping():
            return f"map_from_arrays({literal(list(value))}, {literal(list(value.values()))})"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"Cannot write a {type(value).__name__} as a SQL constant")


def case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return f"({' OR '.join(f'({condition})' for condition in conditions) or 'false'})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return f"({' AND '.join(f'({condition})' for condition in conditions) or 'true'})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {expr}' for name, expr in fields.items())})"


def evaluate_once(expr: str) -> str:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Catalyst inlines a plain projection into each downstream filter, but a generator acts as an
    optimization barrier.
    """
    return f"explode(array({expr}))"


def rows(records: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator that expands each input row into one output row per record."""
    return f"inline(array({', '.join(map(struct, records))}))"

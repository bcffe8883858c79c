"""SQL string builders for expressions applied to hundreds of columns.

Each ``Column`` operation is a call into the JVM, so wide projections are much faster to build as SQL strings.
"""

import re
from collections.abc import Iterable

# Strict patterns for finite ASCII decimals and integers. Spark's cast also accepts "1d", "0x1p3" and "Infinity".
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal that is unaffected by the session's escaping and variable substitution settings."""
    if re.fullmatch(r"[\w .,:/-]*", value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double(value: float | None) -> str:
    """Build a double literal with no loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def typed_array(items: Iterable[str], element_type: str = "DOUBLE") -> str:
    """Build an array expression, cast to ``element_type`` if it is empty."""
    items_sql = ", ".join(items)
    return (
        f"array({items_sql})"
        if items_sql
        else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def without_codegen(value: str) -> str:
    """Wrap an expression in a no-op that disables whole-stage codegen for a very wide projection.

    Whole-stage codegen generates a single method, which the JVM does not JIT-compile if it exceeds 8000 bytes. A
    projection containing a lambda is excluded from whole-stage codegen and is split into small methods instead.
    """
    return f"transform(array({value}), x -> x)[0]"


def wide_array(items: Iterable[str]) -> str:
    """Build a ``typed_array`` that disables whole-stage codegen for its projection (see ``without_codegen``)."""
    return typed_array(
        item if i else without_codegen(item) for i, item in enumerate(items)
    )


def number(name: str, fill_value: float | None = None) -> str:
    """Cast a numeric column to double, replacing null and NaN with ``fill_value``."""
    value = f"nanvl(CAST({quoted(name)} AS DOUBLE), {double(fill_value)})"
    return value if fill_value is None else f"coalesce({value}, {double(fill_value)})"


def parse_double(field: str) -> str:
    """Parse a string as a finite double, returning null for invalid input."""
    value = f"try_cast({field} AS DOUBLE)"
    return f"IF({field} RLIKE r'{DECIMAL_PATTERN}' AND abs({value}) < double('inf'), {value}, NULL)"


def parse_bigint(field: str) -> str:
    """Parse a string as a 64-bit integer, returning null for invalid input."""
    return f"IF({field} RLIKE r'{INTEGER_PATTERN}', try_cast({field} AS BIGINT), NULL)"

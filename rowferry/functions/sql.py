"""Helpers for quoting and building SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def schema(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def text(value: str) -> str:
    """Build a SQL string literal. `${` is escaped to prevent Spark's variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def array(elements: Iterable[str], element_type: str) -> str:
    """Build an array expression that keeps its element type even when empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def key_hash(key_columns: Iterable[str]) -> str:
    """Compute a 64-bit hash of the key columns. Spark's hash skips nulls, so null flags are hashed as well."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(identifier, key_columns))})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether a value equals one of the given strings."""
    return f"({value} IN ({', '.join(text(choice) for choice in choices)}))"


def full_match(value: str, pattern: str) -> str:
    """Check whether the entire value matches a regex. Avoids `$`, which would allow a trailing newline."""
    anchored_pattern = text(rf"^(?:{pattern})\z")
    return f"({value} RLIKE {anchored_pattern})"


def case(selector: str, branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the branch whose key equals the selector."""
    when_clauses = " ".join(
        f"WHEN {text(name)} THEN {result}" for name, result in branches.items()
    )
    return f"CASE {selector} {when_clauses} ELSE {otherwise} END"

"""Quoting and escaping of identifiers and literals in SQL expressions."""

import json
from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_literals(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for use in `IN (...)` or `array(...)`."""
    return ", ".join(map(quote_literal, values))


def sql_constant(value: object, sql_type: str) -> str:
    """Encode nested lists and dicts as a single SQL constant to avoid growing generated code."""
    return f"from_json({quote_literal(json.dumps(value))}, {quote_literal(sql_type)})"

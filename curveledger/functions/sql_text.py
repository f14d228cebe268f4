"""Quoting helpers for SQL expression strings.

Expressions repeated for every column or rule are built as SQL strings, which take a single JVM call instead of
several calls per operator.
"""


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

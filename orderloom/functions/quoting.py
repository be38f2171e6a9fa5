"""Quoting and escaping for Spark SQL identifiers and string literals."""


def quoted(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

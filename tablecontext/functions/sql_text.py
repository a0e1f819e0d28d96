"""Quote and escape SQL identifiers and literals."""

# The dollar sign is escaped because Spark substitutes ${name} even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def string_literal(text: str) -> str:
    return "'" + text.translate(_ESCAPES) + "'"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a finite number as a DOUBLE literal that round-trips exactly."""
    return f"({float(value)!r}D)"

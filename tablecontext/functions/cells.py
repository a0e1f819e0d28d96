"""Parse numbers from manually entered text cells."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from tablecontext.functions.numeric import finite_or_null

# Spark's built-in cast is more lenient: it also accepts '1d', '0x1p3' and surrounding control characters.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NON_FINITE_PATTERN = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"
_COUNT_PATTERN = r"\A[0-9]{1,9}\z"


def parse_numeric_cell(cell: Column | str) -> Column:
    """Parse a cell as a finite decimal number, ignoring surrounding spaces. Return null if it is invalid."""
    text = trim(cell)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def cell_error_reason(cell: Column | str) -> Column:
    """Classify a cell rejected by ``parse_numeric_cell`` as 'null', 'not_finite' or 'not_numeric'."""
    text = trim(cell)
    return (
        when(text.rlike(f"{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}"), "not_finite")
        .when(text != "", "not_numeric")
        .otherwise("null")
    )


def parse_count(text: Column) -> Column:
    """Parse a string of one to nine ASCII digits as an integer. Return null for any other input."""
    return when(text.rlike(_COUNT_PATTERN), text.try_cast("int"))

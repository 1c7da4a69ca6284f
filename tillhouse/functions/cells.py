"""Column expressions for parsing CSV lines with an unknown number of columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Match a quoted or unquoted cell and its trailing comma. Possessive quantifiers avoid stack overflow on long cells.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_cells(line_col: str) -> Column:
    """Split a CSV line into cells. Inside double quotes, commas are literal and a doubled quote is unescaped."""
    line = col(line_col)
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def parse_cell(cell: Column) -> Column:
    """Return the text of a data cell, or null if it is empty."""
    return nullif(cell, lit(""))


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(
        cell.startswith('"') & cell.endswith('"') & (cell != '"'), unquoted
    ).otherwise(cell)

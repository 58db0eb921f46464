"""Expressions for parsing CSV records stored in a string column.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Uploaded
files each have their own header, and malformed lines must be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from facetwise.functions.text import matches

# Matches a quoted cell with inner quotes doubled, or an unquoted cell. Possessive quantifiers
# prevent a stack overflow in the regex engine on long lines.
CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def is_well_formed(line: Column) -> Column:
    return ~line.contains('"') | matches(line, f"{CELL_PATTERN}(?:,{CELL_PATTERN})*+")


def split_raw_cells(line: Column) -> Column:
    """Split a well-formed line into cells, preserving their quotes."""
    regex_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({CELL_PATTERN}),"), 1
    )
    return when(line.contains('"'), regex_cells).otherwise(split(line, ",", -1))


def unquote_cell(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )

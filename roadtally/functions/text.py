"""Conversion between CSV lines and arrays of cells.

Each input file has its own header and column count, and every line must remain traceable by line number.
``from_csv`` requires a fixed schema and hides a line's column count, so lines are split into arrays instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

LINE_END = r"\r?\n"

# Matches a comma and the following cell, including any commas inside quotes.
_CSV_FIELD_PATTERN = r""",((?:"(?:[^"]++|"")*+)?[^,]*)"""

# In cells prefixed with a line feed, matches an opening quote or the second quote of an escaped pair, plus the text
# up to and including the next quote.
_QUOTED_SEGMENT_PATTERN = r"""(?:(?<=\n)"|\G("))([^"\n]*)"?"""


def strip_whitespace(cell: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``cell``."""
    return btrim(cell, lit(WHITE_SPACE))


def csv_cells(line: Column) -> Column:
    """Split a CSV line into cells. Double quotes are special only in a cell that starts with one."""
    # A line cannot contain a line feed, so it is a safe substitute for the delimiter commas.
    delimited = regexp_replace(concat(lit(","), line), _CSV_FIELD_PATTERN, "\n$1")
    unquoted = regexp_replace(delimited, _QUOTED_SEGMENT_PATTERN, "$1$2")
    return when(line.contains('"'), split(substr(unquoted, lit(2)), "\n")).otherwise(
        split(line, ",")
    )


def _quote(cell: Column) -> Column:
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)


def csv_line(cells: Column) -> Column:
    """Join cells into a CSV line, reversing ``csv_cells``. A lone empty cell is quoted to avoid an empty line."""
    return regexp_replace(array_join(transform(cells, _quote), ","), r"\A\z", '""')

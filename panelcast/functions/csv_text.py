"""Expressions for parsing CSV text stored in a column, where each row may have its own header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|")++'


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    return array_remove(split(_strip_bom(text), r"\r?\n"), "")


def split_records(text: Column) -> Column:
    """Split text into CSV records like `split_lines`, but preserve line breaks inside quoted cells."""
    return regexp_extract_all(_strip_bom(text), lit(_RECORD_PATTERN), 0)


def extract_first_line(text: Column) -> Column:
    """Return the first line `split_lines` would produce, or an empty string, without splitting the whole text."""
    return regexp_extract(
        text, rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1
    )


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving any enclosing quotes."""
    quote_aware_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN))
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def unquoted(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape the doubled quotes inside them.

    A cell with an unclosed quote is returned unchanged.
    """
    inner_text = substr(cell, lit(2), length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(cell)

"""Strict parsing of a single CSV line into cells, with detection of malformed lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    concat,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from skillatlas.schemas import RECORD_COLUMNS

# A cell is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking, so matching is linear in the line length.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A(?:{_CELL_PATTERN},)*+{_CELL_PATTERN}\z"

_INTEGER_PATTERN = r"\A *[+-]?\d{1,18} *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

# Column types from narrowest to widest; ``infer_type_index`` returns a 1-based index into these.
CELL_TYPES = ("bigint", "double", "string")


def _unquote(cell: Column) -> Column:
    content = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if it has a misplaced double quote."""
    quoted_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), transform(quoted_cells, _unquote)
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into a generator expression that yields one row.

    The row has the ``header`` cells, the record columns' 0-based ``positions`` (-1 if absent) and
    the ``missing`` record columns. A malformed header is treated as having no columns.
    """
    cells = split_cells(regexp_replace(line, "\\A\ufeff", ""))

    def build_header_struct(header: Column) -> Column:
        positions = [
            array_position(header, name).cast("int") - 1 for name in RECORD_COLUMNS
        ]
        return struct(
            header.alias("header"),
            array(*positions).alias("positions"),
            array_except(lit(list(RECORD_COLUMNS)), header).alias("missing"),
        )

    return inline(transform(array(coalesce(cells, array())), build_header_struct))


def infer_type_index(cell: Column) -> Column:
    """Return the 1-based index in ``CELL_TYPES`` of the narrowest type that can hold the cell."""
    return (
        when(cell.rlike(_INTEGER_PATTERN), 1)
        .when(cell.rlike(_NUMBER_PATTERN), 2)
        .otherwise(3)
    )

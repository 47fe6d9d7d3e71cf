"""Parsing and normalization of skill record fields: text, proficiency, years and upload dates."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    trim,
    upper,
    when,
)

# Score for each proficiency level. Unrecognized levels are scored as intermediate.
PROFICIENCY_SCORES = {"BEGINNER": 1, "INTERMEDIATE": 2, "ADVANCED": 3, "EXPERT": 4}
DEFAULT_SCORE = 2

# Minimum score for an employee to count as qualified in a skill.
QUALIFIED_SCORE = 3

_DECIMAL_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d*)\s*\z"
_FRACTION_ONLY_PATTERN = r"\A\s*[+-]?\."
_DATED_FILE_NAME_PATTERN = r"_(?!0000)(\d{8})\.csv\z"


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def empty_as_null(column: Column | str) -> Column:
    """Convert empty strings to null."""
    text = _to_column(column)
    return when(text != "", text)


def trim_spaces(column: Column | str) -> Column:
    """Trim leading and trailing spaces. A cell of only spaces becomes '' rather than null."""
    return trim(empty_as_null(column))


def normalized(column: Column | str) -> Column:
    """Trim and upper-case text, giving the canonical form used to compare skills and levels."""
    return upper(trim_spaces(column))


def level_to_score(
    column: Column | str,
    level_scores: Mapping[str, int] = PROFICIENCY_SCORES,
    default: int = DEFAULT_SCORE,
) -> Column:
    """Map a normalized proficiency level to its score, or to ``default`` if unknown or null."""
    level = _to_column(column)
    return coalesce(
        *[when(level == name, score) for name, score in level_scores.items()],
        lit(default)
    )


def whole_years(column: Column | str) -> Column:
    """Truncate a plain decimal string to a 32-bit integer, else null, regardless of ANSI mode."""
    text = _to_column(column)
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(
        text.rlike(_DECIMAL_NUMBER_PATTERN),
        coalesce(integer_part, when(text.rlike(_FRACTION_ONLY_PATTERN), 0)),
    )


def date_in_file_name(column: Column | str) -> Column:
    """Extract the date from a ``*_yyyyMMdd.csv`` file name, or null if there is no valid date."""
    digits = regexp_extract(column, _DATED_FILE_NAME_PATTERN, 1)
    iso_text = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return iso_text.try_cast("date")


def format_compact_date(day: date) -> str:
    """Format a date as yyyyMMdd, as used in file names and run timestamps."""
    return day.isoformat().replace("-", "")


def tokenize_name(column: Column | str) -> Column:
    """Split a name into lower-case tokens of two or more letters, numbers or underscores."""
    return regexp_extract_all(lower(column), lit(r"[\p{L}\p{N}_]{2,}"), 0)

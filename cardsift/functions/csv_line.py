"""Validation and parsing of transaction CSV lines.

Spark's CSV reader is too permissive for input validation: it skips blank lines, repairs stray quotes and
parses text such as ``1.5d`` as a number. Each line is therefore validated against a regex first, and only
valid lines are passed to the CSV parser with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    element_at,
    from_csv,
    lit,
    nullifzero,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    substring_index,
    transform,
    when,
)

from cardsift.schema import CSV_SCHEMA, VALUE_COLUMNS


def _build_field_pattern(value_pattern: str) -> str:
    """Build the regex for a field that may be empty, quoted or padded with spaces."""
    return f' *+(?:" *+(?:{value_pattern})?+ *+"|(?:{value_pattern})?+) *+'


_NUMBER_PATTERN = _build_field_pattern(
    r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|-?Infinity"
)
_INTEGER_PATTERN = _build_field_pattern(r"[+-]?+\d++")
_LINE_PATTERN = (
    rf"\A(?:{_NUMBER_PATTERN},){{{len(VALUE_COLUMNS) - 1}}}+{_INTEGER_PATTERN}\z"
)
_FIELD_AND_COMMA_PATTERN = r'\G((?:"[^"]*+"|[^,"]++)*+),'


def _strip_quotes_and_spaces(text: Column) -> Column:
    return replace(replace(text, lit('"')), lit(" "))


def _fits_integer(field: Column) -> Column:
    return (_strip_quotes_and_spaces(field) == "") | _strip_quotes_and_spaces(
        field
    ).try_cast("int").isNotNull()


def is_valid(line: Column) -> Column:
    """Return whether the line has 30 decimal numbers and a 32-bit integer class, any of which may be empty."""
    return line.rlike(_LINE_PATTERN) & _fits_integer(substring_index(line, ",", -1))


def parse_csv_line(line: Column) -> Column:
    """Parse a valid line into a ``CSV_SCHEMA`` struct."""
    return from_csv(
        _strip_quotes_and_spaces(line), CSV_SCHEMA.simpleString(), {"mode": "FAILFAST"}
    )


def find_first_invalid_column(line: Column) -> Column:
    """Return the first unparsable column of an invalid line; null unless it has 31 fields and balanced quotes."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))
    quotes_balanced = regexp_count(line, lit('"')) % 2 == 0
    is_numeric = transform(fields, lambda field: field.rlike(rf"\A{_NUMBER_PATTERN}\z"))
    # If all fields are numeric, the last one must be invalid: the class is not a 32-bit integer.
    position = coalesce(
        nullifzero(array_position(is_numeric, False)), lit(len(VALUE_COLUMNS))
    )
    column_name = element_at(lit(list(VALUE_COLUMNS)), position.cast("int"))
    return when(quotes_balanced & (size(fields) == len(VALUE_COLUMNS)), column_name)

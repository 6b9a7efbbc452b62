"""Column expressions for parsing CSV lines whose schema is unknown or unreliable.

The patterns use only possessive quantifiers, so matching is linear in the line length and long
fields cannot overflow the stack.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from beatbook.functions import ColumnOrName, as_column

# RFC 4180 quoting: a quote is escaped by doubling it, and a backslash is a literal character.
DOUBLED_QUOTES = {"quote": '"', "escape": '"'}
# Spark's reader fails the whole job on a line with more fields than `maxColumns`.
READ_OPTIONS = {**DOUBLED_QUOTES, "maxColumns": "500000"}

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"[^,]*+|(?!")[^,]*+)'
_FIELD_BY_PARITY = r'(?:[^",]++|"[^"]*+"?+)*+'


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)"({_QUOTED_TEXT})"?+(.*+)'
    quoted, suffix = (regexp_extract(field, pattern, group) for group in (1, 2))
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    is_empty = field.isin("", '"', '""')
    return when(is_empty, None).when(field.startswith('"'), unquoted).otherwise(field)


def parse_field_values(record: ColumnOrName) -> Column:
    """Parse a CSV record into an array of unquoted values. Empty fields become null."""
    return transform(split_fields(record), _unquote)


def parse_record(record: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse a CSV record into a struct of strings, mapped to `field_names` by position.

    Empty and missing fields become null. Spark's `from_csv` is avoided because it treats U+FFFF as
    a line terminator and carries the remaining text into the next row.
    """

    def to_struct(values: Column) -> Column:
        return struct(
            *(get(values, i).alias(name) for i, name in enumerate(field_names))
        )

    # The one-element array makes Spark split the record once, not once per field.
    return transform(array(parse_field_values(record)), to_struct)[0]


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote runs to the end of the line."""
    line = as_column(line)
    pattern = rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'
    quote_aware_split = regexp_extract_all(concat(lit(","), line), lit(pattern), 1)
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def ends_in_quotes(line: ColumnOrName, *, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field."""
    line = as_column(line)
    text = concat(lit('"'), line) if starts_in_quotes else line
    is_closed = text.rlike(rf"^{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")
    return when(line.contains('"'), ~is_closed).otherwise(starts_in_quotes)


def count_char(character: str, text: ColumnOrName) -> Column:
    """Count the occurrences of an ASCII character in a string."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def field_count_by_parity(line: ColumnOrName) -> Column:
    """Count fields, treating a comma as a delimiter if an even number of quotes precedes it."""
    return count_char(",", regexp_replace(line, r'"[^"]*+"?+', "")) + 1


def field_by_parity(line: ColumnOrName, position: int) -> Column:
    """Extract a field by 1-based position and strip its quotes. See `field_count_by_parity`."""
    pattern = rf"^(?:{_FIELD_BY_PARITY},){{{position - 1}}}({_FIELD_BY_PARITY})"
    return replace(regexp_extract(line, pattern, 1), lit('"'))

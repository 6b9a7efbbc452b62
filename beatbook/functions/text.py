"""Column expressions for normalizing labels, parsing boolean flags and hashing strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    sha2,
    trim,
    unhex,
    upper,
    when,
)

from beatbook.functions import ColumnOrName


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def normalize_label(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(text))


def clean_label(text: ColumnOrName) -> Column:
    """Apply `normalize_label` and return null if the result is empty."""
    return null_if_empty(normalize_label(text))


def offense_code(text: ColumnOrName) -> Column:
    """Normalize an offense code with `clean_label` and zero-pad it to at least four characters."""
    code = clean_label(text)
    return lpad(code, greatest(length(code), lit(4)), "0")


def is_true(flag: ColumnOrName) -> Column:
    """Return whether a flag equals 'true', ignoring case; never null."""
    return lower(flag).eqNullSafe("true")


def parse_flag(flag: ColumnOrName, *, letters: bool = False) -> Column:
    """Parse case-insensitive 'true'/'false' as a boolean, else null. `letters` adds 'y'/'n'."""
    value = lower(flag)
    true_values, false_values = (
        (["true", "y"], ["false", "n"]) if letters else (["true"], ["false"])
    )
    return when(value.isin(true_values), True).when(value.isin(false_values), False)


def fingerprint(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of a string, for use in equality comparisons."""
    return unhex(sha2(text, 256))

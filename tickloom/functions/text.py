"""Text normalization and tokenization for matching words in headlines."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, regexp_extract_all, translate

from tickloom.functions.columns import ColumnOrName


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only. Full case folding would map some non-ASCII letters to ASCII."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def distinct_words(text: ColumnOrName) -> Column:
    """Extract the distinct ASCII alphanumeric tokens, in uppercase."""
    return array_distinct(regexp_extract_all(ascii_upper(text), lit("[A-Z0-9]+"), 0))

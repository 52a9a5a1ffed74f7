"""Text cleaning. Trimming strips surrounding spaces, but not tabs or non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substr,
    substring,
    transform,
    trim,
    upper,
)

# Words are delimited by ASCII whitespace, or by ASCII punctuation other than ', ` and =.
WORD = r"(?s).*?(?:[\s\p{Punct}&&[^'`=]]|\z)"


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return isnull(trim_to_null(text))


def title_case(text: Column | str) -> Column:
    """Convert to title case. Unlike `initcap`, also split on punctuation, as in `Mary-Jane`."""

    def capitalize(word: Column) -> Column:
        return concat(upper(substring(word, 1, 1)), substr(word, lit(2)))

    words = regexp_extract_all(lower(text), lit(WORD), 0)
    return array_join(transform(words, capitalize), "")

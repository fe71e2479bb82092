"""Column expressions for normalising words and for splitting and joining word lists."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATOR = ", "


def split_words(words: Column | str) -> Column:
    """Split a delimited string into non-empty, untrimmed words, in order. Null returns ``[]``."""
    parts = F.split(F.coalesce(words, F.lit("")), WORD_SEPARATOR)
    return F.array_remove(parts, "")


def join_words(words: Column | str) -> Column:
    return F.array_join(words, WORD_SEPARATOR)


def normalise_spelling(word: Column | str) -> Column:
    """Collapse and trim whitespace, lowercase, and apply Unicode NFC normalisation."""

    @F.pandas_udf("string")
    def to_lowercase_nfc(words: pd.Series) -> pd.Series:
        """Spark has no Unicode normalisation, and its ``lower`` may depend on the JVM locale."""
        return words.map(
            lambda text: unicodedata.normalize("NFC", text.lower()), "ignore"
        )

    trimmed = F.trim(F.regexp_replace(word, r"\p{IsWhite_Space}+", " "))
    non_ascii = F.when(F.octet_length(trimmed) > F.length(trimmed), trimmed)
    lower_ascii = F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    return F.coalesce(to_lowercase_nfc(non_ascii), lower_ascii)

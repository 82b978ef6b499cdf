"""Column expressions for splitting and normalising transcript text.

All of them are built-in Spark expressions, so they run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space code points that Python's argument-less str.split breaks
# on: U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000. Zero-width space
# (U+200B) is not among them.
WHITESPACE_CLASS = (r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")

# A word is a maximal run of anything else.
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"

# Characters stripped from both ends of a word before it is compared with a
# gazetteer phrase: . , ; : ! ? " ' ( ) [ ]
PHRASE_PUNCTUATION_CHARS = ".,;:!?\"'()[]"
# The same set as a regex character-class body.
PHRASE_PUNCTUATION = r""".,;:!?"'()\[\]"""

# Leading or trailing characters that are neither letters nor digits.
NON_ALNUM_EDGES = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"

# Runs of capitalised words of two or more letters joined by single spaces.
CAPITALISED_RUN = r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)*"

CHUNK_WORDS = 15


def words(text: Column) -> Column:
    """Array of the words of ``text``; null for null text."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_groups(word_array: Column, size: int = CHUNK_WORDS) -> Column:
    """Split an array of words into consecutive groups of ``size`` words.

    An empty array gives one empty group, so callers drop empty groups after
    exploding; this keeps the word array computed once per row.
    """
    n = F.coalesce(F.size(word_array), F.lit(0))
    n_groups = F.greatest(F.ceil(n / F.lit(size)).cast("int"), F.lit(1))
    return F.transform(F.sequence(F.lit(0), n_groups - 1),
                       lambda i: F.slice(word_array, i * size + 1, size))


def lexicon_key(word: Column) -> Column:
    """Lower-cased word without leading or trailing non-alphanumerics."""
    return F.regexp_replace(F.lower(word), F.lit(NON_ALNUM_EDGES), F.lit(""))

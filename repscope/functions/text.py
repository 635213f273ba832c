"""Tokens, word lists and stop words, as Spark expressions.

Tokens are maximal runs of Unicode letters, digits and underscore in the
lower-cased text, so apostrophes split words and accented or non-Latin
words stay whole. Scripts written without spaces yield whole runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
DIGITS_ONLY_PATTERN = r"^\p{Nd}+$"

# Stop words left out of term counts and phrases.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "i", "in", "is",
    "it", "its", "my", "of", "on", "or", "so", "that", "the", "this", "to", "was", "with",
)

# Word-list scorer: words that count as positive, and as negative.
POSITIVE_WORDS = (
    "good", "great", "love", "excellent", "amazing", "perfect", "best", "bon", "génial",
    "super", "جيد", "ممتاز", "最高", "lekker",
)
NEGATIVE_WORDS = (
    "bad", "terrible", "awful", "broken", "hate", "worst", "slow", "mauvais", "nul", "déçu",
    "سيء", "最悪", "sleg",
)


def tokens(text: Column) -> Column:
    """All tokens of ``text`` in order; null when text is null."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def is_term(token: Column) -> Column:
    """Whether a token counts as a term: no stop word, not digits alone."""
    return ~token.isin(*STOP_WORDS) & ~token.rlike(DIGITS_ONLY_PATTERN)


def term_tokens(text: Column) -> Column:
    """Tokens kept for term counts: no stop words, no digit-only tokens."""
    return F.filter(tokens(text), is_term)


def count_in(toks: Column, words) -> Column:
    """How many elements of ``toks`` are in ``words`` (null if toks is null)."""
    return F.when(toks.isNotNull(), F.size(F.filter(toks, lambda t: t.isin(*words)))).cast("int")


def opinion_words(text: Column) -> Column:
    """The tokens of ``text`` that a word list has, in order; null when text is null."""
    return F.filter(tokens(text), lambda t: t.isin(*POSITIVE_WORDS, *NEGATIVE_WORDS))


def strip_unicode(text: Column) -> Column:
    """Remove all surrounding Unicode whitespace (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(text, r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")

"""Column expressions for report text: normalisation, sentence breaks, terms and word tokens.

Every function here returns a Spark ``Column`` built from built-in functions, so the work stays
inside the JVM and whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a report: Unicode white space as Python's str.strip()
# sees it (tab to carriage return, the four information separators U+001C-U+001F, space, next
# line, no-break space, ogham space, the typographic spaces U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Abbreviations after which a full stop does not end a sentence.
ABBREVIATIONS = r"e\.g|i\.e|vs|mr|mrs|ms|dr|prof|inc|corp|ltd|co|u\.s|u\.k"

# A sentence ends at white space that follows '.', '!' or '?' and up to three closing quotes or
# brackets, unless the stop ends an ellipsis, a single letter, a number or an abbreviation.
# A line break on its own is not a boundary.
SENTENCE_END = r"""(?<=[.!?]["')\]}]{0,3})(?<!\.\.)"""
SENTENCE_BREAK = SENTENCE_END + r"(?<!(?:^|\s)(?:\p{L}|[0-9]{1,20}|" + ABBREVIATIONS + r")\.)\s+"
# The same without a list of abbreviations; the white space stays with what follows.
POSSIBLE_BREAK = SENTENCE_END + r"(?<!(?:^|\s)(?:\p{L}|[0-9]{1,20})\.)(?=\s)"

# A scoring term: a maximal run of two or more Unicode letters, digits or underscores.
TERM = r"[\p{L}\p{N}_]{2,}"

# A word token: a word with inner hyphens, dots or apostrophes, an ellipsis, or any other single
# symbol that is not white space.
WORD = r"[\p{L}\p{N}_]+(?:[-.'][\p{L}\p{N}_]+)*|\.\.\.|[^\s\p{L}\p{N}_]"

# Texts whose sentences a caller's splitter returns together.
TEXTS_AT_ONCE = 200


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: str | Column) -> Column:
    """Lowercase (full Unicode mapping), then strip white space from both ends."""
    return F.btrim(F.lower(col_of(text)), F.lit(WHITESPACE))


def split_sentences(normalized: str | Column) -> Column:
    """Split already-normalised text into an array of sentences, dropping empty pieces.

    Null text gives a null array.
    """
    pieces = F.split(col_of(normalized), SENTENCE_BREAK)
    return F.filter(pieces, lambda s: s != F.lit(""))


def segment_text(text: str | Column) -> Column:
    """Normalise raw report text and split it into sentences."""
    return split_sentences(normalize_text(text))


def by_few_texts(split: Callable[[str], list[str]]) -> Callable[[Column], Column]:
    """``split`` as a column function from texts to arrays of strings; null text gives a null array.

    It runs on Arrow batches.  The pieces of few texts are held at a time, as those of a whole batch
    of long texts take much memory.
    """

    def split_all(batches):
        for texts in batches:
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                yield texts.iloc[first : first + TEXTS_AT_ONCE].map(lambda t: None if t is None else split(t))

    split_all.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(split_all, "array<string>")


def caller_splitter(splitter: Callable[[str], list[str]]) -> Callable[[Column], Column]:
    """A caller's function from one text to its sentences, as a column function.

    It gets normalised text and may load a model of its own; empty sentences are dropped.
    """
    return by_few_texts(lambda text: [s for s in splitter(text) if s])


def extract_terms(lowered: str | Column) -> Column:
    """Array of scoring terms of a lowercased string, in order, repeats kept."""
    return F.regexp_extract_all(col_of(lowered), F.lit(TERM), 0)


def count_terms(lowered: str | Column) -> Column:
    """Number of scoring terms in a lowercased string (0 for null)."""
    return F.size(F.coalesce(extract_terms(lowered), F.array())).cast("bigint")


def word_tokens(sentence: str | Column) -> Column:
    """Array of word and punctuation tokens of a sentence, in order."""
    return F.regexp_extract_all(col_of(sentence), F.lit(WORD), 0)


def flatten_newlines(text: str | Column) -> Column:
    """Replace each line feed with one space; carriage returns stay."""
    return F.replace(col_of(text), F.lit("\n"), F.lit(" "))


def sentence_places(text: str, lengths: Iterable[int]) -> list[tuple[int, int]]:
    """Start and end in ``text`` of its sentences, given their lengths once lowercased.

    Between sentences stands only white space.  'İ' is the one character that lowercases to two.
    """
    places, at = [], len(text) - len(text.lstrip(WHITESPACE))
    for length in lengths:
        while text[at] in " \t\n\x0b\f\r":
            at += 1
        end = at + int(length)
        if "İ" in text[at:end]:
            end, left = at, length
            while left > 0:
                left -= 2 if text[end] == "İ" else 1
                end += 1
        places.append((at, end))
        at = end
    return places

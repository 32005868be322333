"""Text expressions: cleaning, tokenising, review keys and names from paths.

All of them are native Spark column expressions, so they run inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: the Unicode white space class.
# TAB, LF, VT, FF, CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

#: Removes the class above at both ends only.  ``\z`` is the true end of input;
#: ``$`` would also match before a final line break.
STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z"

#: The same characters one by one.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
              "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

#: Every character that is not a lower-case ASCII letter or a space.
NON_WORD_PATTERN = "[^a-z ]"

#: Tokens are the pieces between single spaces; empty pieces are kept.
TOKEN_SEPARATOR = " "

#: Affixes around a category name in landed file names: reviews_<name>_5.json.gz
FILE_PREFIX = "reviews_"
FILE_SUFFIX = "_5"
CATEGORY_STEM_PATTERN = r"(?s)^reviews_(.*)_5\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(text) -> Column:
    """Remove Unicode white space at both ends, as Python's ``str.strip()``.

    Trimming looks at the ends only; a pattern would be tried at every space inside the text.
    """
    return F.trim(_col(text), F.lit(WHITESPACE))


def clean_text(text) -> Column:
    """Lower-case, strip, then turn each non ``a-z``/space character into one space.

    The order matters: stripping runs before the replacement, so punctuation at
    the ends becomes trailing spaces that are kept.  Null stays null.
    """
    return F.regexp_replace(strip_whitespace(F.lower(_col(text))), NON_WORD_PATTERN, " ")


def tokens(cleaned) -> Column:
    """Split cleaned text at every single space; ``n`` spaces give ``n + 1`` tokens."""
    return F.split(_col(cleaned), TOKEN_SEPARATOR, -1)


def non_empty_token_count(cleaned) -> Column:
    """Number of non-empty tokens of a cleaned text; null for null text."""
    return F.size(F.filter(tokens(cleaned), lambda t: t != F.lit("")))


def review_key(asin="asin", reviewer="reviewerID") -> Column:
    """``asin-reviewerID``; null parts are skipped, both null give ''."""
    return F.concat_ws("-", _col(asin), _col(reviewer))


def last_path_segment(path) -> Column:
    return F.substring_index(_col(path), "/", -1)


def file_stem(path) -> Column:
    """Last ``/`` segment of a path up to, not including, its first ``.``."""
    return F.substring_index(last_path_segment(path), ".", 1)


def category_from_stem(stem) -> Column:
    """``reviews_<name>_5`` -> ``<name>``; null when either affix is missing."""
    s = _col(stem)
    return F.when(s.rlike(CATEGORY_STEM_PATTERN), F.regexp_extract(s, CATEGORY_STEM_PATTERN, 1))


def category_from_path(path) -> Column:
    return category_from_stem(file_stem(path))

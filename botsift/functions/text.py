"""Column expressions for post text: masking, whitespace, and token extraction.

All patterns are Java regular expressions evaluated inside the JVM, so these
expressions stay in whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An http(s) URL: lower-case scheme, then a run of '!', the ASCII range '$'..'_'
# (digits, capitals and most punctuation) and 'a'-'z'.  '#', '~', '"', space and
# any non-ASCII character end it.
URL_PATTERN = r"https?://[!$-_a-z]+"
# Placeholder that replaces every URL.
URL_PLACEHOLDER = "http://url.removed"

# A mention: '@' followed by Unicode letters, Unicode digits and '_'.
MENTION_PATTERN = r"@[\p{L}\p{N}_]+"
# Placeholder that replaces every mention.
MENTION_PLACEHOLDER = "@user"

# Whitespace as Python's str.split() sees it: U+0009-U+000D, U+001C-U+0020,
# U+0085 and every Unicode separator (spaces, line and paragraph separators).
SPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]+"

# Characters Python's str.isupper() accepts: upper-case letters plus the
# upper-case Roman numerals, circled capitals and squared/negative capitals.
UPPER_PATTERN = (
    r"[\p{Lu}\x{2160}-\x{216F}\x{24B6}-\x{24CF}\x{1F130}-\x{1F149}"
    r"\x{1F150}-\x{1F169}\x{1F170}-\x{1F189}]"
)

# A hashtag: '#' not preceded by a letter, digit or '_', then a non-empty run of
# Unicode letters, digits and '_' (captured).
HASHTAG_PATTERN = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"

# A mention handle, captured without the '@'.
MENTION_HANDLE_PATTERN = r"@([\p{L}\p{N}_]+)"

# A URL as in URL_PATTERN with its host captured: the leading run of ASCII
# letters, digits, '.' and '-' after '://'.  The lookahead keeps the rule that
# a URL needs at least one character after the scheme.
URL_HOST_PATTERN = r"https?://(?=[!$-_a-z])([A-Za-z0-9.\-]*)[!$-_a-z]*"


def text_or_empty(text: Column | str) -> Column:
    """The post text with NULL read as the empty string."""
    return F.coalesce(_col(text), F.lit(""))


def mask_urls(text: Column | str) -> Column:
    """Replace every URL with the fixed placeholder."""
    return F.regexp_replace(text_or_empty(text), URL_PATTERN, URL_PLACEHOLDER)


def mask_mentions(text: Column | str) -> Column:
    """Replace every @mention with '@user'."""
    return F.regexp_replace(text_or_empty(text), MENTION_PATTERN, MENTION_PLACEHOLDER)


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to one space and strip both ends."""
    return F.trim(F.regexp_replace(text_or_empty(text), SPACE_PATTERN, " "))


def normalize_text(text: Column | str) -> Column:
    """The text a sentiment model reads: URLs masked, then mentions, then whitespace."""
    return collapse_whitespace(mask_mentions(mask_urls(text)))


def hashtags(text: Column | str) -> Column:
    """Distinct lower-cased hashtags of a text, as an array."""
    found = F.regexp_extract_all(text_or_empty(text), F.lit(HASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(found, F.lower))


def mention_handles(text: Column | str) -> Column:
    """Every mentioned handle of a text, lower-cased, in order and with repeats."""
    found = F.regexp_extract_all(text_or_empty(text), F.lit(MENTION_HANDLE_PATTERN), 1)
    return F.transform(found, F.lower)


def url_hosts(text: Column | str) -> Column:
    """Lower-cased host of every URL in a text, in order, skipping empty hosts."""
    found = F.regexp_extract_all(text_or_empty(text), F.lit(URL_HOST_PATTERN), 1)
    return F.filter(F.transform(found, F.lower), lambda h: h != "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

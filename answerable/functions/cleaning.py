"""HTML cleaning of question bodies as Spark column expressions.

The cleaner is a fixed sequence of deletions applied one after the other.
Every step is a built-in string function (``regexp_replace``, ``replace``,
``translate``), so a whole table is cleaned inside whole-stage codegen with
no Python in the loop.  Null in gives null out at every step.

The order is part of the definition: URLs go before anchors, so a URL may
swallow an anchor's closing ``>`` and the anchor pass then deletes up to the
next ``>``; bare tags are removed tag by tag, so ``<<a>b>`` vanishes while
``<<b>a>`` leaves ``<a>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from answerable.functions.patterns import NONSPACE, SURROUNDING_WHITESPACE

CODE_PLACEHOLDER = " code shown here "

# Bare tags deleted by strip_bare_tags, in the order they are removed.
BARE_TAGS = (
    "a", "b", "p", "pre", "blockquote", "del", "dd", "dl", "dt", "em",
    "h1", "h2", "h3", "i", "img", "kbd", "li", "ol", "s", "sup", "sub",
    "strong", "ul", "br", "hr",
)

# Opening tags whose attributes are deleted up to the next '>', in order.
ATTRIBUTE_TAG_STARTS = ("<a href", "<img src", "<pre class")

SYMBOLS = "$#="


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_replacement(text: str) -> str:
    """Escape a literal for use as a Java regex replacement."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def mask_code(c: Column | str, placeholder: str = CODE_PLACEHOLDER) -> Column:
    """Replace each shortest ``<code>...</code>`` span with ``placeholder``."""
    return F.regexp_replace(_col(c), r"(?s)<code>.*?</code>", _java_replacement(placeholder))


def strip_urls(c: Column | str) -> Column:
    """Delete ``http`` and the run of non-white-space characters after it."""
    return F.regexp_replace(_col(c), "http" + NONSPACE + "+", "")


def strip_attribute_tags(c: Column | str, starts: tuple[str, ...] = ATTRIBUTE_TAG_STARTS) -> Column:
    """Delete from each tag start (``<a href`` ...) to the next ``>``, one pass per start."""
    out = _col(c)
    for start in starts:
        out = F.regexp_replace(out, "(?s)" + _quote(start) + ".*?>", "")
    return out


def _quote(literal: str) -> str:
    return "\\Q" + literal + "\\E"


def strip_newlines(c: Column | str) -> Column:
    """Delete line feeds; carriage returns and other white space stay."""
    return F.replace(_col(c), F.lit("\n"), F.lit(""))


def strip_hyphens(c: Column | str) -> Column:
    """Delete every ASCII hyphen."""
    return F.replace(_col(c), F.lit("-"), F.lit(""))


def strip_bare_tags(c: Column | str, tags: tuple[str, ...] = BARE_TAGS) -> Column:
    """For each tag in turn delete ``<tag>`` and then ``</tag>`` (exact, lower case)."""
    out = _col(c)
    for tag in tags:
        out = F.replace(out, F.lit("<" + tag + ">"), F.lit(""))
        out = F.replace(out, F.lit("</" + tag + ">"), F.lit(""))
    return out


def strip_symbols(c: Column | str, chars: str = SYMBOLS) -> Column:
    """Delete each of ``chars``."""
    return F.translate(_col(c), chars, "")


def clean_html(c: Column | str) -> Column:
    """The full cleaner: code, URLs, attribute tags, newlines, hyphens, bare tags, symbols."""
    out = mask_code(c)
    out = strip_urls(out)
    out = strip_attribute_tags(out)
    out = strip_newlines(out)
    out = strip_hyphens(out)
    out = strip_bare_tags(out)
    return strip_symbols(out)


def concat_title_body(title: Column | str, body: Column | str, sep: str = "") -> Column:
    """Uncleaned title, ``sep``, cleaned body; a null part is left out with its separator."""
    return F.concat_ws(sep, _col(title), clean_html(body))


def join_tags(c: Column | str, sep: str = ",") -> Column:
    """Tags joined into one string; null elements are skipped, null lists stay null."""
    return F.array_join(_col(c), sep)


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space (the full Unicode set, not only spaces)."""
    return F.regexp_replace(_col(c), SURROUNDING_WHITESPACE, "")

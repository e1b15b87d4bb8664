"""Regular-expression building blocks shared by cleaning and tokenising.

Java's ``\\s`` and ``\\S`` are ASCII-only, so the white-space set is spelled
out: it is exactly the set of characters Python's ``str.isspace`` accepts,
which is what the pipeline has always split and stripped on.
"""

# White space: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CHARS = (
    r"\t-\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

WHITESPACE = "[" + WHITESPACE_CHARS + "]"
NONSPACE = "[^" + WHITESPACE_CHARS + "]"

# Leading or trailing runs of white space, for an exact ``strip``.
SURROUNDING_WHITESPACE = "^" + WHITESPACE + "+|" + WHITESPACE + "+$"

# Anything that is not a Unicode letter (general category L).
NON_LETTER = r"[^\p{L}]"

"""Whitespace handling for feedback text and model replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace code points that Python's str.split() splits on: U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. Written as a Java regex character class.
WHITESPACE_CLASS = (
    r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


# A run of white space that is no plain single space between ASCII characters. Most text is neither, and a
# letter fails the first test, which takes a third of the time of looking for WHITESPACE_CLASS everywhere.
_UNEVEN_SPACE = rf"(?: (?![!-~])|[\x00-\x1F\x{{80}}-\x{{FFFF}}&&{WHITESPACE_CLASS}]){WHITESPACE_CLASS}*"


# The same code points as a plain string, for Spark's trim(chars).
WHITESPACE_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove whitespace (the set above) from both ends; NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c) -> Column:
    """Collapse every whitespace run to one space and trim; NULL gives ''.

    Nothing else changes: zero-width characters, soft hyphens, other
    control characters, case and Unicode forms are kept as they are.
    """
    collapsed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), _UNEVEN_SPACE, " ")
    return F.trim(collapsed)

"""SQL expression builders for strings."""

from riskloom.functions.sql import literal

# Characters with the Unicode White_Space property. Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace.

    Most strings start and end with visible ASCII, so a fast path checks those two bytes and skips the trim.
    """
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND substring(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def normalize_category(text: str) -> str:
    """Normalize a manually entered category by trimming and uppercasing it.

    Spark's ``upper`` uses the JVM locale, so ``i`` is replaced first to avoid the Turkish dotted capital I.
    """
    return f"upper(replace({strip(text)}, 'i', 'I'))"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string, including any trailing newline, matches the regex."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"

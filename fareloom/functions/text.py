"""String normalization. Spark's built-in ``trim`` removes only the space character."""

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_ESCAPES = "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE)


def literal_sql(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def trimmed_sql(column: str) -> str:
    """Return SQL that trims surrounding whitespace. Blank strings become empty, not null."""
    return f"btrim({column}, '{_WHITE_SPACE_ESCAPES}')"


def lower_code_sql(column: str) -> str:
    """Return SQL that trims and lowercases a code, such as a status."""
    return f"lower({trimmed_sql(column)})"


def upper_code_sql(column: str) -> str:
    """Return SQL that trims and uppercases a code, such as a currency."""
    return f"upper({trimmed_sql(column)})"

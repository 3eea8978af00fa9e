"""Column expressions for tokens, blank checks, snippets and list rendering.

A token is a maximal run of characters that are not Unicode white space. The
white-space set is the Unicode ``White_Space`` property, spelled out so that
the JVM regex engine, Python and DuckDB all agree on it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, LF, VT, FF, CR, space, NEL, NBSP,
# ogham space mark, en quad .. hair space, line separator, paragraph
# separator, narrow NBSP, medium mathematical space, ideographic space.
WHITE_SPACE_JAVA = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WHITE_SPACE_PY = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

TOKEN_PATTERN = f"[^{WHITE_SPACE_JAVA}]+"
SPACE_PATTERN = f"[{WHITE_SPACE_JAVA}]+"
TOKEN_RE = re.compile(f"[^{WHITE_SPACE_PY}]+")


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text`` in order (empty for null text)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def n_tokens(text: Column) -> Column:
    """Number of tokens of ``text``; 0 for null."""
    return F.size(tokens(text))


def has_token(text: Column) -> Column:
    """True when ``text`` holds at least one non-white-space character."""
    return F.coalesce(text.rlike(f"[^{WHITE_SPACE_JAVA}]"), F.lit(False))


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return ~has_token(text)


def snippet(text: Column, length: int, mark: str = "always") -> Column:
    """First ``length`` code points of ``text``.

    ``mark='always'`` appends ``...`` to every snippet, ``mark='cut'`` only to
    texts longer than ``length``, ``mark='never'`` never.
    """
    head = F.substring(F.coalesce(text, F.lit("")), 1, length)
    if mark == "always":
        return F.concat(head, F.lit("..."))
    if mark == "cut":
        return F.when(F.length(F.coalesce(text, F.lit(""))) > length, F.concat(head, F.lit("..."))).otherwise(head)
    return head


def quoted_list(names: Column) -> Column:
    """Render an array of strings as a bracketed list of quoted names.

    Each name is single-quoted, or double-quoted when it holds a single quote;
    names are joined by ``', '``. Null or empty arrays give ``[]``.
    """
    quoted = F.transform(
        F.coalesce(names, F.array().cast("array<string>")),
        lambda n: F.when(F.instr(n, "'") > 0, F.concat(F.lit('"'), n, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), n, F.lit("'"))),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def text_or_empty(value: Column) -> Column:
    """Null becomes the empty string; other values are cast to string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def last_segment(path: Column) -> Column:
    """File name: the part of a path after its last ``/``."""
    return F.element_at(F.split(path, "/"), -1)


def iso_instant(value: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` ending in ``Z`` or ``+00:00`` to a UTC timestamp.

    Anything else, including other offsets and fractional seconds, gives null.
    """
    shaped = value.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|\+00:00)\z")
    body = F.substring(value, 1, 19)
    parsed = F.try_to_timestamp(body, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return F.when(F.coalesce(shaped, F.lit(False)), parsed)

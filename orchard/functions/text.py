"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(text: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode space separators (such as no-break space) included."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", "")

# White space as Python's str.isspace() sees it: ASCII white space, the Unicode
# space separators and the file/group/record/unit separators.
WHITESPACE = r"[\s\p{Z}\x1c-\x1f\x85]"


def whitespace_tokens(text: Column | str) -> Column:
    """Split on runs of white space, dropping empty tokens; a null text gives an empty array."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.coalesce(c, F.lit("")), WHITESPACE + "+")
    return F.filter(parts, lambda t: F.length(t) > 0)


def characters(text: Column | str, pattern: str | None = None) -> Column:
    """Code points of a text (one array element per code point), optionally only those matching ``pattern``."""
    c = F.col(text) if isinstance(text, str) else text
    if pattern is not None:
        return F.regexp_extract_all(c, F.lit(pattern), 0)
    return F.when(F.length(c) > 0, F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.substring(c, i, 1))) \
        .otherwise(F.array().cast("array<string>"))


def adjacent_pairs(tokens: Column, sep: str = " ") -> Column:
    """Each token joined to the next one by ``sep``; empty for fewer than two tokens."""
    return F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
                      F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
                      lambda a, b: F.concat(a, F.lit(sep), b))

"""Text helpers: pattern positions, empty-string handling, name slugs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex flags that can be written inline: i (case-insensitive), m (multi-line),
# s (dot matches newline). Case-sensitive is the default.
INLINE_FLAGS = set("ims")


def with_flags(pattern: str, flags: str = "") -> str:
    """Prefix a pattern with inline flags; unknown flags are rejected."""
    bad = set(flags) - INLINE_FLAGS - {"c"}
    if bad:
        raise ValueError(f"unsupported regex flags: {''.join(sorted(bad))}")
    inline = "".join(f for f in flags if f in INLINE_FLAGS)
    return f"(?{inline}){pattern}" if inline else pattern


def regexp_position(text: Column, pattern: str, occurrence: int = 1, position: int = 1,
                    flags: str = "") -> Column:
    """1-based character position of the n-th match at or after ``position``,
    0 when there are fewer matches. Matches do not overlap: each search
    starts where the previous match ended. Patterns must not refer back to
    groups by number."""
    if occurrence < 1 or position < 1:
        raise ValueError("occurrence and position start at 1")
    pat = with_flags(pattern, flags)
    offset = F.lit(position - 1)  # characters before the current search window
    found = F.lit(True)
    result = F.lit(0)
    for _ in range(occurrence):
        window = F.substr(text, offset + 1)
        # Counted in the text before the match: the engine's own position counts
        # characters beyond U+FFFF twice.
        before = F.length(F.regexp_extract(window, rf"\A([\s\S]*?)(?:{pat})", 1))
        hit = F.when(F.regexp_instr(window, F.lit(pat)) > 0, before + 1).otherwise(0)
        match_len = F.length(F.regexp_extract(window, pat, 0))
        found = found & (hit > 0)
        result = F.when(found, offset + hit).otherwise(F.lit(0))
        # Next search starts after this match (at least one character on).
        offset = offset + hit - 1 + F.greatest(match_len, F.lit(1))
    return F.when(text.isNull(), F.lit(None)).otherwise(result).cast("int")


def slugify(name: str) -> str:
    """Normalised column name: lower case, runs of spaces or dashes to ``_``,
    other symbols dropped, a leading digit prefixed with ``_``."""
    s = re.sub(r"[ -]+", "_", name.lower())
    s = re.sub(r"[^a-z0-9_]", "", s)
    if s[:1].isdigit():
        s = "_" + s
    return s

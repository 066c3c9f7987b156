"""Text matching used by searches and reconciliation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_email(col: Column | str) -> Column:
    """Lower case after trimming spaces, tabs and line breaks at both ends; empty becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.lower(F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    return F.when(trimmed != "", trimmed)


def contains_ignore_case(col: Column | str, needle: str) -> Column:
    """Literal, case-insensitive substring test; ``%`` and ``_`` are ordinary characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.instr(F.lower(c), needle.lower()) > 0


def like_pattern(search: str) -> str:
    """``'%' || search || '%'`` for ILIKE, keeping ``%`` and ``_`` as wildcards.

    A backslash escapes the next character; one before an ordinary character is dropped, as SQL
    databases with a backslash escape do, instead of raising an error.
    """
    out = re.sub(r"\\(.)", lambda m: m.group(0) if m.group(1) in "%_\\" else m.group(1), search,
                 flags=re.S)
    if out.endswith("\\") and not out.endswith("\\\\"):
        out = out[:-1]
    return f"%{out}%"

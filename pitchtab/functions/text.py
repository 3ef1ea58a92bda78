"""String helpers that reproduce Python's notion of white space on the JVM.

Spark's ``trim`` removes only spaces and Java's ``\\s`` is ASCII-only, while
the jobs strip and split on Unicode white space. ``WHITESPACE`` is every
character for which ``str.isspace`` holds, built from that rule.
"""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character, in code-point order (rule: str.isspace).
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def _class_body(chars: str) -> str:
    out = []
    for ch in chars:
        cp = ord(ch)
        out.append(f"\\x{{{cp:x}}}")
    return "".join(out)


# Body of a regex character class matching one white-space character (Java syntax).
WS_CLASS = _class_body(WHITESPACE)
WS = f"[{WS_CLASS}]"


def strip_ws(c: Column | str) -> Column:
    """Strip Unicode white space from both ends, like Python's ``str.strip()``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def strip_chars(c: Column | str, chars: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(chars))


def java_pattern(pattern: str) -> str:
    """Give ``\\s`` and ``\\d`` of a pattern their Unicode meaning for Java's engine.

    ``\\s`` becomes the ``str.isspace`` set and ``\\d`` becomes ``\\p{Nd}``, both
    inside and outside character classes.
    """
    out = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "s":
                out.append(WS_CLASS if in_class else WS)
            elif nxt == "d":
                out.append(r"\p{Nd}")
            else:
                out.append(ch + nxt)
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    return "".join(out)


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob (``*``, ``?``) to an anchored Java regex.

    ``*`` and ``?`` never match ``/``, so names in subfolders do not match.
    """
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append("[^/]*")
        elif ch == "?":
            parts.append("[^/]")
        else:
            parts.append(re.escape(ch))
    return "(?s)^" + "".join(parts) + r"\z"

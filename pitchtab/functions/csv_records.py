"""Split the text of one CSV file into records.

Comma separator, double-quote quoting with doubled quotes inside, quoted
fields may span lines, LF or CRLF line ends, nothing trimmed. A blank line
is a record with no fields. A final record cut off inside quotes keeps the
text read so far.
"""

from __future__ import annotations

import csv
import io
import re
import sys

LONE_CR = re.compile(r"\r(?!\n)")


def split_records(text: str) -> list[list[str]]:
    """Records as lists of fields. Fields may be of any length; a CR without LF is ordinary text."""
    csv.field_size_limit(sys.maxsize)
    if LONE_CR.search(text):
        # The reader ends a record at any CR, so another character that the text lacks stands in.
        stand_in = next(c for c in map(chr, range(0xE000, 0x10FFFF)) if c not in text)
        return [[field.replace(stand_in, "\r") for field in record] for record in split_records(LONE_CR.sub(stand_in, text))]
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True, strict=False))

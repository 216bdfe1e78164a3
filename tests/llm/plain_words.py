"""Words of a text, found the plain way."""

from __future__ import annotations

import re

NON_SPACE = re.compile(rb"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None, pattern: re.Pattern = NON_SPACE, lower: bool = True) -> list[bytes]:
    data = (text or "").encode()
    return pattern.findall(data.lower() if lower else data)

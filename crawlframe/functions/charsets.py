"""The charset that a response declares."""

from __future__ import annotations

import re

_CHARSET = re.compile(r"""charset\s*=\s*["']?([^"';\s]+)""", re.IGNORECASE)


def charset_of(content_type: str | None) -> str:
    """The charset that a Content-Type header names; UTF-8 if it names none,
    or one that Python does not know."""
    found = _CHARSET.search(content_type or "")
    if found:
        try:
            "".encode(found[1])
            return found[1]
        except (LookupError, ValueError):
            pass
    return "utf-8"

"""Words of a text: runs of characters other than the space and U+0009 to U+000D."""

from __future__ import annotations

import pyarrow as pa

#: The same definition for regular expressions of Java and Python.
WORD = r"[^\x20\x09-\x0D]+"

SPACES = b" \t\n\x0b\x0c\r"


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8, null as empty.

    ``bytes.split()`` then yields the words, and ``bytes.lower()`` changes A to Z only.
    """
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]

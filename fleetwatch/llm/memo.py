"""A bounded memo for values worked out once per distinct key."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any


class Memo(dict):
    """``memo[key]`` is ``make(key)``, kept until ``limit`` keys are held; then the memo starts afresh.

    Emptying only costs time: results never depend on what is held.
    """

    def __init__(self, make: Callable[[Any], Any], limit: int = 400_000, known: dict | None = None):
        super().__init__(known or {})
        self.make, self.limit, self.known = make, limit, known or {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
            self.update(self.known)
        value = self[key] = self.make(key)
        return value


# Byte-level vocabularies write each byte as one visible character: printable Latin-1 bytes
# as themselves, the others, in order, as the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names.

    The driver reads it and sends it along, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()

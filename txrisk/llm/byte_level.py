"""The printable stand-ins that byte-level vocabularies use for the 256 byte values."""

from __future__ import annotations

import os

#: Bytes that stand for themselves: the printable characters of Latin-1. The others, in
#: order, stand as the characters from code point 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
STAND_INS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}


def as_symbols(piece: str) -> str:
    """``piece`` with one stand-in character for each of its UTF-8 bytes."""
    return piece.encode().decode("latin-1").translate(STAND_INS)


def read_tokenizer(path: str | None, name: str) -> str:
    """The JSON text of a tokenizer file: ``path``, or ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()

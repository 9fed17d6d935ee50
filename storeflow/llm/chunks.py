"""Per-worker caches of what a tokenizer makes of each chunk of text.

Tokenizers cut a text before they merge symbols, so no token spans the place
where white space starts after a word. Texts can be cut there into chunks
(white space, then what follows up to the next white space), and a chunk that
was met before needs no second encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np

# White space as tokenizers see it, for use in a character class.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
SPACE_AFTER_SPACE = re.compile(f"[{SPACES}] ")

CACHED_CHUNKS = 350_000
CACHED_LENGTH = 64


class ChunkCache(dict):
    """Maps a chunk to ``encode(chunk)``.

    When it is full, all entries become the older generation, from which those
    still in use come back. ``known`` holds entries that never leave.
    """

    def __init__(self, encode: Callable[[str], object], known: dict | None = None):
        super().__init__(known or {})
        self.encode, self.known, self.older = encode, known or {}, {}

    def __missing__(self, chunk: str) -> object:
        value = self.older.get(chunk)
        if value is None:
            value = self.encode(chunk)
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS + len(self.known):
                self.older = dict(self)
                self.clear()
                self.update(self.known)
            self[chunk] = value
        return value


class TextEncoder:
    """Encodes whole texts to little-endian 32-bit ids, chunk by chunk."""

    def __init__(self, encode_chunk: Callable[[str], bytes]):
        self.encode_chunk = encode_chunk
        # Keys lack the space that nearly every chunk starts with.
        self.after_space = ChunkCache(lambda chunk: encode_chunk(" " + chunk))

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<u4")
        if text[-1] != " " and text[0] != " " and not SPACE_AFTER_SPACE.search(text):
            first, *others = text.split(" ")
            found = [self.encode_chunk(first), *map(self.after_space.__getitem__, others)]
        else:
            found = [self.after_space[chunk[1:]] if chunk[0] == " " else self.encode_chunk(chunk)
                     for chunk in CHUNKS.findall(text)]
        return np.frombuffer(b"".join(found), "<u4")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

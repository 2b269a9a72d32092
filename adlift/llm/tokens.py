"""Token ids of whole texts from a public tokenizer's file, as packed integers.

A byte-level vocabulary never joins characters across the start of a word, so a
text's ids are those of its space-led pieces in order. Each distinct piece is
encoded by the tokenizers library once per worker and remembered.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np

# A piece is a word with the space before it, or white space that leads no word.
_PIECES = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Characters that Python takes for white space and the tokenizer's pattern does not.
_ODD_SPACES = re.compile("[\x1c-\x1f]")
# Pieces a worker remembers, and how long they may be.
REMEMBERED = 1_000_000
SHORT = 64
# New pieces that are encoded together.
LINES = 1000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The file of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; spelled-out special tokens keep their id."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.known: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of pieces that hold no line break, encoded many at a time as lines of one text."""
        found = []
        for at in range(0, len(words), LINES):
            lines = words[at : at + LINES]
            (data,) = self._encode(["\n" + "\n".join(lines)])
            starts = np.flatnonzero(np.frombuffer(data, "<u4") == self.line_break)
            bounds = [*(4 * starts).tolist(), len(data)]
            found += [data[a + 4 : b] for a, b in pairwise(bounds)]
        return found

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids; an empty or NULL text has none."""
        known, met = self.known, set()
        pieces: list[list[str] | None] = []
        for text in texts:
            odd = text and _ODD_SPACES.search(text)
            pieces.append(None if odd else _PIECES.findall(text or ""))
            met.update(pieces[-1] or ())
        new = [p for p in met if p not in known]
        words, spaces = [p for p in new if not p.isspace()], [p for p in new if p.isspace()]
        known.update(zip(words, self._encode_words(words), strict=True))
        known.update(zip(spaces, self._encode(spaces), strict=True))
        find = known.__getitem__
        encoded = [self._encode([t])[0] if p is None else b"".join(map(find, p)) for t, p in zip(texts, pieces, strict=True)]
        for piece in new:
            if len(piece) > SHORT:
                del known[piece]
        if len(known) > REMEMBERED:
            # The pieces met first are the frequent ones.
            self.known = dict(islice(known.items(), REMEMBERED // 2))
        return encoded

    def __call__(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return Encoder(path)

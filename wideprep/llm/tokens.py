"""Token ids of whole texts from a public tokenizer file, through a cache of pieces.

Encoding a corpus spends most of its time on words already seen. A text is cut
where a white-space run begins, a place no pre-tokenizer pattern here reaches
across, so the ids of the text are the ids of its pieces in order. Each Python
worker keeps the ids of recent pieces, within a bound on their number.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# White_Space of Unicode: Python's \s without the four separators U+001C to U+001F.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

# White space other than single spaces and line feeds needs the careful cut.
RUNS = ("  ", "\n\n", " \n", "\n ")
OTHER_SPACE = re.compile(r"[\x00\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

# A Latin-1 word as running text has it, perhaps with marks behind.
PLAIN = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

# What keeps a text from being put in lower case and cut into words as a whole: letters
# beyond Latin-1, and separators that only Python takes for white space.
NOT_LATIN = re.compile(r"[^\x00-\x1b\x20-\xff]")

# Longest piece kept: longer ones hardly repeat and would fill memory.
LONGEST_KEPT = 64
#: Pieces that a worker keeps, at about 200 bytes each.
KEPT_PIECES = 500_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """``text`` cut where white space begins; joined again the pieces give ``text``."""
    if any(run in text for run in RUNS) or OTHER_SPACE.search(text):
        return PIECE.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE's letter for each byte: printable Latin-1 stands for itself,
    the others take the letters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + k) for k, b in enumerate(others)}


class PieceIds(dict):
    """Piece to its ids, as little-endian unsigned 32-bit integers; missing pieces
    are encoded on demand. At ``limit`` pieces the cache starts anew."""

    def __init__(self, path: str, limit: int = KEPT_PIECES):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.lower = self.tokenizer.normalizer is not None
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.limit = limit
        self.letters = _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        plain = PLAIN.fullmatch(piece)
        if plain is None:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        else:
            ids = self.plain_word(*plain.groups())
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids

    def plain_word(self, before: str, word: str, after: str) -> bytes:
        """Ids of a Latin-1 word with the white space and the marks around it, each a
        pre-token of its own; a bare word goes straight to the merges."""
        if after:
            return self[before + word] + self[after]
        if self.lower:
            if before or not word.islower():
                return self[word.lower()]
        elif before == "\n":
            return self[before] + self[word]
        else:
            word = before + word
        letters = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def text_ids(self, text: str) -> bytes:
        """Ids of a whole text. Where case and white space don't count, words are looked up
        without them, so that fewer different ones need encoding."""
        if self.lower and not NOT_LATIN.search(text):
            lowered = text.lower()
            # Special tokens count only as they are written.
            if not any(token in lowered for token in self.special):
                return b"".join(map(self.__getitem__, lowered.split()))
        return b"".join(map(self.__getitem__, pieces(text)))


@lru_cache(maxsize=2)
def piece_ids(path: str, limit: int = KEPT_PIECES) -> PieceIds:
    """The worker's cache for a tokenizer file; it lasts from task to task."""
    return PieceIds(path, limit)

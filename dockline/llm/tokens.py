"""Token ids of whole texts with a given tokenizer, word by word from a cache."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from struct import pack

from tokenizers import Tokenizer

# Unicode white space, as the tokenizers' own split patterns know it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space with the word after it.  No token of a pre-tokenizer that splits
# before white space crosses these borders, and none looks beyond them.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Pieces a process remembers, and the longest of them in characters.
KNOWN_PIECES = 700_000
KNOWN_LENGTH = 40
# Characters of text whose new pieces go through the tokenizer together.
GROUP_LENGTH = 4_000_000


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts as the tokenizer does, without special tokens.

    Natural text repeats its words, so each distinct word with its leading
    white space goes through the tokenizer once and is then looked up.  Strings
    of special tokens inside a text are ordinary text.  The ids of a text come
    as little-endian unsigned 32-bit integers.
    """

    _made: dict[int, TextEncoder] = {}

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, spec: str) -> TextEncoder:
        """The encoder of this process for a tokenizer, kept for its next tasks."""
        if hash(spec) not in cls._made:
            cls._made[hash(spec)] = cls(spec)
        return cls._made[hash(spec)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        group, size = [], 0
        for text in texts:
            group.append(PIECE.findall(text or ""))
            size += len(text or "")
            if size > GROUP_LENGTH:
                yield from self._look_up(group)
                group, size = [], 0
        yield from self._look_up(group)

    def _look_up(self, group: list[list[str]]) -> Iterator[bytes]:
        missing = list(set().union(*group).difference(self.known))
        encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        # Frequent pieces come early, so a full store keeps what it has.
        room = max(0, KNOWN_PIECES - len(self.known))
        for piece, one in zip(missing, encoded):
            ids = one.ids
            self.known[piece] = pack(f"<{len(ids)}I", *ids)
        for pieces in group:
            yield b"".join(map(self.known.__getitem__, pieces))
        for number, piece in enumerate(missing):
            if number >= room or len(piece) > KNOWN_LENGTH:
                del self.known[piece]

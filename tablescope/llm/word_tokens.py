"""Token ids of whole texts by a lower-casing word tokenizer, word by word.

The tokenizer's own rules treat white space as a border and never merge across
it, so a text's ids are its words' ids in order. Most words come back again and
again; the library encodes each of them once and the ids are kept.
"""

from __future__ import annotations

import os
import struct
import unicodedata

from tokenizers import Tokenizer


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for their own byte; the other bytes take the
    characters from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in visible else next(spare)) for byte in range(256)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """Word to its ids, as bytes of little-endian unsigned 32-bit integers."""

    #: Words kept per task at most; beyond it the store starts afresh.
    LIMIT = 800_000

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".," and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]  # not kept: the word itself is
        if word.isalpha():  # one unit to the tokenizer, so its model can be asked directly
            letters = word if word.isascii() else "".join(self.characters[b] for b in word.encode())
            ids = [token.id for token in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = _packed(ids)
        if len(word) < 100:
            self[word] = found
        return found

    def of(self, text: str | None) -> bytes:
        """The text's ids; a null text has none."""
        if len(self) > self.LIMIT:
            self.clear()
            self[""] = b""
        text = text or ""
        # A final sigma would be lower-cased by its place in the word; the tokenizer goes by letter.
        lowered = text.replace("Σ", "σ").lower()
        # The tokenizer composes characters before it lower-cases them: that is left to it.
        if not (unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lowered)):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, lowered.replace("\n", " ").split(" ")))

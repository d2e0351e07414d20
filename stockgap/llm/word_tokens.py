"""Token ids of whole texts from a tokenizer file, with repeated words encoded once.

The tokenizer drops white space and never joins characters across it, so a text's
ids are its words' ids in order. Most words of a corpus repeat; each is encoded
when first met and looked up afterwards, which is many times faster than encoding
every text. Texts that spell out a special token take the tokenizer's own path.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

# Marks that form a token run of their own after a letter or digit.
TAIL = b".,!?;:#*$%&"
MAX_WORDS = 1_000_000
# The one letter whose lower case ends in a combining mark, which joins the marks after it.
DOTTED_I = "\u0130".encode()


class WordTokens(dict):
    """Lower-cased word (bytes) to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        # How the byte-level vocabulary spells the bytes of non-ASCII letters.
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {}
        for code in [*range(0x80, 0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x1000)]:
            self.spelling.update(zip(chr(code).encode(), level.pre_tokenize_str(chr(code))[0][0]))

    def text(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text."""
        if b"<|" in text:
            return self._direct(text.decode())
        if len(self) > MAX_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(TAIL)
        body = core.decode()
        if DOTTED_I in word:
            ids = self._direct(word.decode())
        elif len(core) == len(word) and body.isalpha():
            ids = self._letters(body)
        elif core and len(core) < len(word) and (body[-1].isalpha() or body[-1].isdecimal()):
            ids = self[core] + self[word[len(core):]]
        else:
            ids = self._direct(word.decode())
        self[word] = ids
        return ids

    def _direct(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        """Ids of a run of letters, straight from the merge model."""
        if not word.isascii():
            # Character by character: a whole word's lower() treats a final sigma apart.
            word = unicodedata.normalize("NFC", word)
            word = "".join(map(str.lower, word)) if "\u03a3" in word else word.lower()
            if not word.isalpha():
                return self._direct(word)
            word = word.encode().decode("latin-1").translate(self.spelling)
        return _packed([t.id for t in self.model.tokenize(word)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_tokens(content: str) -> WordTokens:
    """One cache per worker process, shared by the tasks it runs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(Tokenizer.from_str(content))

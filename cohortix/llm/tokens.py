"""Token ids of whole texts by a word-level byte-pair vocabulary, one distinct word at a time.

The vocabulary drops white space and never merges across it, so a text's ids
are its words' ids in order.  Words repeat, so each worker remembers the ids of
those it has met.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

VOCABULARY = "word_bpe_49k.json"
#: Words that a worker remembers, about 200 bytes each; others are encoded again when they return.
REMEMBERED_WORDS = 250_000
#: Western letters and then ASCII signs but no apostrophe: always two separate pieces for the vocabulary.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file, compressed, read once where the job starts and sent along with it."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return zlib.compress(f.read())


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_str(zlib.decompress(vocabulary).decode())
        self.model = self.tokenizer.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            return b"".join([self.known.get(w) or self._word(w) for w in words])

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        plain = PLAIN_WORD.fullmatch(word)
        if plain is None:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif plain[2]:
            ids = self._piece(plain[1].lower()) + self._piece(plain[2])
        else:
            ids = self._piece(word.lower())
        return self._remember(word, ids)

    def _piece(self, piece: str) -> bytes:
        found = self.known.get(piece)
        if found is None:
            symbols = piece if piece.isascii() else self.byte_level.pre_tokenize_str(piece)[0][0]
            found = self._remember(piece, _packed([t.id for t in self.model.tokenize(symbols)]))
        return found

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(self.known) < REMEMBERED_WORDS:
            self.known[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


@lru_cache(maxsize=1)
def word_encoder(vocabulary: bytes) -> WordEncoder:
    """The worker's encoder; it outlives a task, and with it the words it has met."""
    return WordEncoder(vocabulary)

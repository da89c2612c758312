"""Token ids of whole texts, computed inside tasks with a public tokenizer file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np

from starwright.llm.worker_memory import take_over

# Words remembered by one Python worker; reaching the bound clears them, which costs only time.
REMEMBERED_WORDS = 1_000_000
# Words that go to the library in one call.
WORDS_PER_CALL = 5_000
# How byte-level vocabularies write the space byte.
SPACE = "\u0120"


class TokenEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    Such tokenizers start a new token at a space that stands before a visible character, so a text
    is cut there, each different word is encoded once and its ids are reused. White space of any
    kind after a space may join it in one token; a text with such a place goes to the library
    whole, and so does a text that spells out a special token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        ids = self._tokenizer.get_vocab()
        self.vocabulary = max(ids.values()) + 1
        self._opens_word = np.zeros(self.vocabulary, dtype=bool)
        self._opens_word[[i for token, i in ids.items() if token.startswith(SPACE)]] = True
        self._inner: dict[str, bytes] = {}  # words after a space

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self._inner))
        if len(self._inner) + len(new) > REMEMBERED_WORDS:
            self._inner.clear()
            new = list(words)
        for start in range(0, len(new), WORDS_PER_CALL):
            part = new[start:start + WORDS_PER_CALL]
            found = self._tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)
            ids = np.array(found[0].ids, dtype="<u4")
            # Each word was given with one space before it, so a token with a space opens a word.
            opens = np.append(np.flatnonzero(self._opens_word[ids]), len(ids)) * 4
            raw, opens = ids.tobytes(), opens.tolist()
            self._inner.update(zip(part, (raw[a:b] for a, b in zip(opens, opens[1:], strict=False)),
                                   strict=True))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Per text, its ids as little-endian unsigned 32-bit integers (null: none)."""
        for text in texts:
            if text and any(token in text for token in self._special):
                yield self._library([text])[0]
                continue
            first, *rest = (text or "").split(" ")
            words = set(rest)
            new = words.difference(self._inner)
            if (rest and not first) or any(not word or word[0].isspace() for word in new):
                yield self._library([text])[0]
                continue
            if new:
                self._learn(words)
            yield self._library([first])[0] + b"".join(map(self._inner.__getitem__, rest))


_ENCODERS: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The encoder of ``path`` in this Python worker, kept for the tasks that follow."""
    take_over("tokens", _ENCODERS.clear)
    if path not in _ENCODERS:
        _ENCODERS[path] = TokenEncoder(path)
    return _ENCODERS[path]


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

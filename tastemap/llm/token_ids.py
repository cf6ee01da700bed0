"""Token ids of whole texts from a tokenizers file, encoding each distinct word once."""

from __future__ import annotations

import os
from array import array

import numpy as np

MAX_REMEMBERED = 800_000
MAX_WORD = 64
_encoders: dict[str, "WordEncoder"] = {}


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across spaces or line breaks.

    Words repeat far more often than they are new, so the packed ids of short
    words are kept in a table.  When it is full a new one begins, and words still in use move over.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    def __call__(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        try:
            return np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.uint32)
        except KeyError:
            return self._with_new_words(words)

    def _with_new_words(self, words: list[str]) -> np.ndarray:
        if len(self._known) > MAX_REMEMBERED:
            self._known, self._earlier = {}, self._known
        long = self._learn(set(words).difference(self._known))
        ids = {**{w: self._known[w] for w in set(words) - long.keys()}, **long} if long else self._known
        return np.frombuffer(b"".join(map(ids.__getitem__, words)), np.uint32)

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Encode new words and remember the short ones; returns the long ones.

        The tokenizer ignores case and splits letters from punctuation, so a word before a
        full stop or comma, or in capitals, takes the ids of the plain word.  Only words that end
        in an ASCII letter are taken apart: normalising others may leave a combining mark at
        the end, which the tokenizer joins with the punctuation.
        """
        parts = {}
        for word in words:
            if word in self._earlier:
                self._known[word] = self._earlier[word]
                continue
            apart = word[-1:] in (".", ",") and word[:-1].isalpha() and word[-2].isascii()
            stem, end = (word[:-1], word[-1]) if apart else (word, "")
            parts[word] = (stem.lower() if stem.isascii() else stem, end)
        stems = [s for s in {s for part in parts.values() for s in part} if s not in self._known]
        # Lower-case ASCII letters need no normalising or splitting, so they go straight to the model.
        plain = {s for s in stems if s.isascii() and s.isalpha()}
        found = {stem: array("I", [t.id for t in self._model.tokenize(stem)]).tobytes() for stem in plain}
        others = [s for s in stems if s not in plain]
        encoded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found.update((stem, array("I", e.ids).tobytes()) for stem, e in zip(others, encoded))
        self._known.update((s, ids) for s, ids in found.items() if len(s) <= MAX_WORD)
        ids_of = lambda s: found[s] if s in found else self._known[s]
        long = {}
        for word, (stem, end) in parts.items():
            (self._known if len(word) <= MAX_WORD else long)[word] = ids_of(stem) + ids_of(end)
        return long


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]

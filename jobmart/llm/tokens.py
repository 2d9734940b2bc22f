"""Token ids of whole texts, encoding each different word once per task."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable

import numpy as np

END_ID = 2
ID_TYPE = np.dtype("<u4")

_WORDS = re.compile(r"\s*\S+|\s+")
# Python counts these control characters as white space, the tokenizers' patterns do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in _SEPARATORS]
# One word of Latin letters, with a space before it and punctuation after it.
_PLAIN = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_LATIN = "".join(chr(c) for c in range(256) if chr(c).isalpha() and _PLAIN.fullmatch(chr(c)))
_LATIN_1 = "".join(chr(c) for c in range(256) if not chr(c).isspace())


def _in_latin_1(text: str) -> bool:
    """Whether all characters are among the first 256, of which each has one lower-case form, whatever follows it."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


# Words that an encoder remembers, about 200 bytes each.  A quarter of them costs about a third more time.
REMEMBERED = 1_000_000


class _Words(dict):
    """Ids of words, encoded when they are first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode(word)
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of up to ``remember`` words.

    Texts are cut where white space follows a word.  No token of a tokenizer
    that splits at white space crosses such a cut, so the ids equal those of
    the whole text.  Where the tokenizer drops white space and case, words are
    remembered without them, so that fewer are new.  Strings of special tokens
    in a text are ordinary text.
    """

    def __init__(self, path: str, remember: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._model = self.tokenizer.model
        self.remember = remember
        self._known = _Words(self._encode_word)
        self._letters = _byte_letters()
        # What the tokenizer makes of a space before a word; None if it does not work on bytes.
        form = self._prepared(" ab")
        self._space = form[:-2] if form in ("ab", self._letters[32] + "ab") else None
        normal = self.tokenizer.normalizer.normalize_str(_LATIN) if self.tokenizer.normalizer else _LATIN
        self._lower = normal == _LATIN.lower()
        if not self._lower and normal != _LATIN:
            self._space = None
        self._drops_space = all(self._prepared(space + "ab") == "ab" for space in _SPACES)
        self._drops_case = (self._drops_space and self._lower
                            and self.tokenizer.normalizer.normalize_str(_LATIN_1) == _LATIN_1.lower())

    def _prepared(self, word: str) -> str:
        """The word as it reaches the vocabulary, if it stays in one part."""
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(word) if self.tokenizer.pre_tokenizer else []
        return parts[0][0] if len(parts) == 1 else ""

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word that is not known yet.

        Letters and the punctuation after them are never merged, so both are
        looked up on their own, and letters go straight to the vocabulary's
        merges, which takes half the time of the whole tokenizer.
        """
        match = _PLAIN.fullmatch(word) if self._space is not None else None
        if not match:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        space, letters, rest = match.groups()
        if rest:
            return self._known[space + letters] + self._known[rest]
        if self._lower:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self._letters)
        tokens = self._model.tokenize((self._space if space else "") + letters)
        return array("I", [token.id for token in tokens]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        text = text or ""
        if len(self._known) > self.remember:
            self._known.clear()
        return b"".join(map(self._known.__getitem__, self._words(text)))

    def _words(self, text: str) -> list[str]:
        """The parts of a text that are encoded on their own."""
        if any(mark in text for mark in _SEPARATORS):
            return [text]
        if not self._drops_space:
            return _WORDS.findall(text)
        return (text.lower() if self._drops_case and _in_latin_1(text) else text).split()


@functools.lru_cache(maxsize=2)
def word_encoder(path: str, remember: int = REMEMBERED) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return WordEncoder(path, remember)

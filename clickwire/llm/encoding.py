"""Token ids of whole texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

# Words remembered by one worker in each of two generations, about 100 MB each.
MEMORY = 600_000
# Runs that a split at white space, letters, digits and marks never joins, and clitics.
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d+|(?:[^\w\s]+|_+)+")
_latest: dict[tuple, "WordEncoder"] = {}


def remembered(build: Callable[..., "WordEncoder"], *args) -> "WordEncoder":
    """The encoder that this worker's last task used, with the words it knows, or else a new one."""
    key = (build.__module__, build.__qualname__, *args)
    if key not in _latest:
        _latest.clear()
        _latest[key] = build(*args)
    return _latest[key]


class WordEncoder:
    """Encodes texts word by word through a memory of the words seen.

    Fits tokenizers that never join characters across white space. ``encode`` takes a list of
    distinct words and returns the ids of each, as numbers or as their bytes. Words repeat so
    often that texts are encoded several times faster than as a whole.

    The memory has two generations. When the younger one is full it becomes the older one, and
    words met again move up, so frequent words are never forgotten.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[list[int] | bytes]], split=bytes.split, dtype="<u4"):
        self._encode, self._split, self._dtype = encode, split, dtype
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        """The text's ids, each as a little-endian number."""
        words = self._split(text)
        missing = set(words).difference(self._known)
        if missing:
            self._learn(missing, words)
        return b"".join(map(self._known.__getitem__, words))

    def _learn(self, missing: set[bytes], words: list[bytes]) -> None:
        if len(self._known) + len(missing) > MEMORY and self._known:
            self._older, self._known = self._known, {}
            missing = set(words)
        new = []
        for word in missing:
            ids = self._older.get(word)
            if ids is None:
                new.append(word)
            else:
                self._known[word] = ids
        for word, ids in zip(new, self._encode(new) if new else ()):
            self._known[word] = ids if isinstance(ids, bytes) else np.array(ids, self._dtype).tobytes()


def tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_piece_encoder(definition: str) -> WordEncoder:
    """An encoder for a tokenizers-library definition (its JSON text) that drops white space and
    case, splits letters, digits and marks from each other, and works on bytes.

    Runs of plain letters go straight to the library's BPE model, in its alphabet of bytes.
    Anything else takes the whole way through its normaliser and splitter.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(definition)
    model, plain = tokenizer.model, re.compile("[a-zß-öø-ÿ]+").fullmatch
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    in_bytes = str.maketrans({chr(c): byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)})
    odd = re.compile(r"<\||[İΣ]").search  # special tokens, and capitals whose small form is two characters or depends on its place

    def whole(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def letters(text: str) -> bytes:
        found = model.tokenize(text if text.isascii() else text.translate(in_bytes))
        return array("I", [t.id for t in found]).tobytes()

    @lru_cache(maxsize=10_000)
    def marks(text: str) -> bytes:
        return whole(text)

    def encode(words: list[bytes]) -> Iterator[bytes]:
        for word in words:
            as_is = word.decode()
            text = as_is.lower()
            if plain(text):
                yield letters(text)
            elif plain(text[:-1]) and text[-1] in ".,;:!?":
                yield letters(text[:-1]) + marks(text[-1])
            elif odd(as_is) or not text.isprintable() or not unicodedata.is_normalized("NFC", as_is):
                yield whole(as_is)
            else:
                yield b"".join([letters(p) if plain(p) else marks(p) for p in PARTS.findall(text)])

    # capitals are the same words, but not in a special token
    return WordEncoder(encode, split=lambda text: (text if b"<|" in text else text.lower()).split())

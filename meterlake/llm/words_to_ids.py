"""Token ids of many texts at once for a vocabulary whose tokens never cross white space.

Each distinct word of a slice is tokenized once and its ids are laid out for every occurrence.
"""

from __future__ import annotations

import gc
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.parts import spread, words_of
from meterlake.llm.token_counts import load_tokenizer

#: The characters that stand for bytes without a printable form (0x7f to 0xa0, and 0xad).
_UNPRINTED = {b: 256 + 33 + i for i, b in enumerate([*range(0x7F, 0xA1), 0xAD])}
_LAST_LATIN = "ÿ"

#: A letter and the signs (but no apostrophe) that end its word.
_ENDING = r"(\p{L})([!-&(-/:-@\[-`{-~]+[ \n])"

#: Words whose ids a worker remembers from slice to slice unless told otherwise, about 200 bytes each.
KEPT_WORDS = 250_000


class WordTokenizer:
    """Whole texts to ids through their distinct words.

    It suits vocabularies that drop white space, lower-case texts and split letters from signs. Words of
    plain letters go straight to the vocabulary's merges; all others take the whole tokenizer.
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        self.tokenizer = load_tokenizer(path)
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers

    def _word(self, word: str) -> bytes | None:
        """The ids of a word of plain letters; None for others."""
        if not word.isalpha():
            return None
        ascii_only = word.isascii()
        if not ascii_only and max(word) > _LAST_LATIN:
            return None
        word = word.lower()
        if not ascii_only:
            word = word.encode().decode("latin-1").translate(_UNPRINTED)
        return array("I", [t.id for t in self.merge(word)]).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids start (one entry more than texts), and all ids (32-bit unsigned)."""
        # Signs after a letter are tokens of their own, so a space before them changes nothing. Special tokens are
        # case-sensitive and hold signs themselves; where there may be one, texts stay as they are.
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), pattern=_ENDING, replacement=r"\1 \2")
        starts, words = words_of(texts)
        if not len(words):
            return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint32)
        coded = words.dictionary_encode()
        collecting = gc.isenabled()
        gc.disable()  # hundreds of thousands of small objects, none in a cycle
        try:
            flat, size = self._ids(coded.dictionary.to_pylist())
        finally:
            if collecting:
                gc.enable()
        which = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[which])])
        return ends[starts], flat[spread((np.cumsum(size) - size)[which], size[which])]

    def _ids(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all distinct words in one array, and how many each word has."""
        if len(self.known) > self.kept_words:
            self.known.clear()
        ids = list(map(self.known.get, distinct))
        for i in [i for i, x in enumerate(ids) if x is None]:
            ids[i] = self.known[distinct[i]] = self._word(distinct[i])
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([distinct[i] for i in rest], add_special_tokens=False)):
            ids[i] = self.known[distinct[i]] = array("I", found.ids).tobytes()
        return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


@cache
def word_tokenizer(path: str, kept_words: int = KEPT_WORDS) -> WordTokenizer:
    """One tokenizer for each worker process, so that its remembered words serve later tasks too."""
    return WordTokenizer(path, kept_words)

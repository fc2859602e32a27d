"""Fast token ids for tokenizers that drop white space.

Such a tokenizer gives a word the same ids wherever it stands, so each distinct
word is encoded once and its ids are copied to all its places. Known words are
kept between batches, up to `KNOWN_WORDS`; then the store starts anew. Plain
words are encoded many at a time, as one text: the last token of each word shows
where it ends.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from cohortkit.llm.words import Words

KNOWN_WORDS = 1_000_000
#: Western letters, then ASCII marks other than the apostrophe: the tokenizer splits such a word in two there.
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+([!-&(-/:-@\[-`{-~]+)?")
TOGETHER = 1000


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges with these starts and sizes, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class KnownWords:
    """Token ids of words, each encoded once by `encoded`."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.store = np.zeros(0, np.uint32)

    def encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after the other, and how many each has."""
        raise NotImplementedError

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words of a batch, and how many each word has."""
        hashes, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.sum() + len(self.hashes) > KNOWN_WORDS:
            self.forget()
            new[:] = True
        data = words.data.tobytes()
        spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
        store, sizes = self.encoded([data[a:b] for a, b in spans])
        starts = np.concatenate([self.starts, len(self.store) + np.cumsum(sizes) - sizes])
        known, sizes = np.concatenate([self.hashes, hashes[new]]), np.concatenate([self.sizes, sizes])
        order = np.argsort(known)
        self.hashes, self.starts, self.sizes = known[order], starts[order], sizes[order]
        self.store = np.concatenate([self.store, store])
        at = np.searchsorted(self.hashes, hashes)[place]
        return self.store[spread(self.starts[at], self.sizes[at])], self.sizes[at]


class WordTokens(KnownWords):
    """Token ids by word for the tokenizer in the JSON text `definition`."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        # Spark gives a task one core. Threads of the tokenizer would add no speed, and each keeps memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        # The definition is large, and parsing all of it would leave each worker with more memory than it needs.
        suffix = re.search(r'"end_of_word_suffix":\s*"([^"]*)"', definition)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix[1])]] = True

    def encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [word.decode() for word in words]
        out: list = [None] * len(words)
        plain = [(i, 2 if m[1] else 1) for i, w in enumerate(words) if self.last.any() and (m := PLAIN.fullmatch(w))]
        groups = [plain[i:i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        texts = [" ".join(words[i] for i, _ in group) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            parts = np.cumsum([n for _, n in group])
            if len(ends) == parts[-1]:
                for (i, _), own in zip(group, np.split(ids, ends[parts[:-1] - 1])):
                    out[i] = own
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(found.ids, np.uint32)
        return np.concatenate([np.zeros(0, np.uint32), *out]), np.array([len(ids) for ids in out], np.int64)


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The encoder of this Python process, with the words it knows from earlier batches."""
    return WordTokens(definition)

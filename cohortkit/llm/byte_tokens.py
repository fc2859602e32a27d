"""Fast token ids for byte-level BPE tokenizers.

Such a tokenizer first splits a text with a pattern, in which white space can
only begin a piece, never end one before a word, and a letter and a mark (other
than the apostrophe) are never in one piece. So a text may be cut before each
run of white space and between letters and marks, and the parts have the same
ids wherever they stand. Each distinct part is encoded once and its ids are
copied to all its places.

New parts are encoded many at a time, as one text. The tokens of a text have
exactly its bytes, so their lengths tell where each part ends.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortkit.llm.word_tokens import TOGETHER, KnownWords, spread
from cohortkit.llm.words import SPACES, Words, joined

LETTERS, MARKS = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True
MARKS[[n for n in range(33, 127) if not chr(n).isalnum() and chr(n) != "'"]] = True
#: White space beyond ASCII, as the numbers that its UTF-8 bytes make.
WIDE_SPACES = np.array([int.from_bytes(chr(c).encode(), "big") for c in
                        (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def parts(texts: pa.Array | pa.ChunkedArray) -> Words:
    """The texts cut where pieces end for certain; together the parts have all bytes."""
    data, offsets = joined(texts)
    begins = SPACES[data]
    begins[1:] &= ~SPACES[data[:-1]]
    at = np.flatnonzero(begins)
    before = np.concatenate([np.zeros(3, np.uint8), data]).astype(np.int64)
    last = (before[at + 1] << 8) | before[at + 2]
    begins[at[np.isin(last, WIDE_SPACES) | np.isin(last | (before[at] << 16), WIDE_SPACES)]] = False
    begins[1:] |= MARKS[data[1:]] & LETTERS[data[:-1]]
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, np.append(starts[1:], len(data))[:len(starts)],
                 np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first, offsets)


class ByteTokens(KnownWords):
    """Token ids by part for the tokenizer in the JSON text `definition`.

    Names of special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [word.decode() for word in words]
        joinable = [bool(SPACES[word[0]]) and not text[-1].isspace() for word, text in zip(words, texts)]
        order = np.argsort(joinable, kind="stable")
        alone = len(words) - sum(joinable)
        groups = [[i] for i in order[:alone]] + [order[i:i + TOGETHER] for i in range(alone, len(words), TOGETHER)]
        found = self.tokenizer.encode_batch_fast(["".join(texts[i] for i in g) for g in groups], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(f.ids, np.uint32) for f in found)])
        bounds = np.cumsum([len(words[i]) for i in order], dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), bounds) + 1
        starts, back = np.concatenate([[0], ends[:-1]])[:len(ends)], np.argsort(order)
        sizes = (ends - starts)[back]
        return ids[spread(starts[back], sizes)], sizes


@lru_cache(maxsize=1)
def byte_tokens(definition: str) -> ByteTokens:
    """The encoder of this Python process, with the parts it knows from earlier batches."""
    return ByteTokens(definition)

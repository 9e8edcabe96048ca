"""Token counts of whole texts, long ones through overlapping chunks.

A huge text is never encoded in one call. It is cut into chunks that overlap;
each is encoded with the offsets of its tokens, and neighbours are spliced at a
boundary inside their overlap that both encodings share and that is proven
stable: white space that the tokenizer drops, so that no token can reach across
it from either side. If an overlap holds no such boundary, it is widened.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tenantcast.llm.text_blocks import map_texts

# Characters of a chunk and of the first overlap tried.
CHUNK_CHARS = 32768
OVERLAP_CHARS = 256
# Encoded words remembered in each worker process.
MEMORY_WORDS = 400_000

WHITE = " \t\n\v\f\r"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class TokenCounter:
    """Counts tokens for tokenizers that drop white space between words.

    Such a tokenizer encodes a text as its words one by one. Texts that fit one
    chunk are counted that way: each different word goes through the library
    once. Longer ones are encoded chunk by chunk with token offsets.
    """

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk_chars, overlap_chars
        self.sizes: dict[str, int] = {}
        if self._library(["a b", "a", "b"])[0] != sum(self._library(["a", "b"])):
            raise ValueError("this tokenizer keeps white space; its words can't be counted one by one")

    def _library(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> None:
        """Encode the words not seen yet."""
        if len(self.sizes) > MEMORY_WORDS:
            self.sizes.clear()
        new = list(words.difference(self.sizes))
        self.sizes.update(zip(new, self._library(new)))

    def starts(self, text: str, start: int, stop: int) -> np.ndarray:
        """Where the tokens of ``text[start:stop]`` begin in ``text``."""
        offsets = self.tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
        return np.fromiter((first for first, _ in offsets), np.int64, len(offsets)) + start

    def count_chunked(self, text: str) -> int:
        """Tokens of a text of any length, spliced from overlapping chunks."""
        total = start = begin = 0
        stop = self.chunk + self.overlap
        left = self.starts(text, 0, stop)
        while stop < len(text):
            after, overlap = start + self.chunk, self.overlap
            right_stop = after + self.chunk + overlap
            right = self.starts(text, after, right_stop)
            while not (shared := self._boundary(text, left, right, after)):
                overlap *= 2
                stop = after + overlap
                left = self.starts(text, start, stop)
                if stop >= len(text):
                    return total + int((left >= begin).sum())
                if stop > right_stop:
                    right, right_stop = self.starts(text, after, stop), stop
            total += int(((left >= begin) & (left < shared)).sum())
            start, begin, left, stop = after, shared, right, right_stop
        return total + int((left >= begin).sum())

    @staticmethod
    def _boundary(text: str, left: np.ndarray, right: np.ndarray, after: int) -> int:
        """First place beyond ``after`` where both encodings begin a token behind white space; 0 if there is none."""
        shared = np.intersect1d(left, right[right > after])
        return next((int(place) for place in shared if text[place - 1] in WHITE), 0)

    def count(self, texts: Sequence[str]) -> list[int]:
        words = [_WORD.findall(t) if len(t) <= self.chunk else None for t in texts]
        self.learn(set().union(*[w for w in words if w]))
        size = self.sizes.__getitem__
        counts = [sum(map(size, w)) if w is not None else -1 for w in words]
        return [self.count_chunked(t) if c < 0 else c for t, c in zip(texts, counts)]


@functools.lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file. A worker process keeps it, and the words it remembers, for its next tasks."""
    return TokenCounter(path)


def count_tokens(df: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text beside its ``keep`` columns.

    Null texts count as empty. The tokenizer file must be readable by every
    executor. Other columns are left out; repeated rows get repeated results.
    """

    def setup():
        counter = token_counter(tokenizer_path)

        def count(texts: pa.Array):
            values = [t or "" for t in texts.to_pylist()]
            return [len(v.encode()) for v in values], counter.count(values)

        return count

    return map_texts(df, text, keep, "n_bytes long, n_tokens long", setup)

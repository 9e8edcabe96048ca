"""Exact merge-type (BPE) piece encoding by backtracking, and decoding.

Encoding a word walks left to right over the vocabulary pieces that match at
each place (found by one Aho-Corasick pass) and takes the longest piece whose
merge with its left neighbour is stable: merging the two pieces' characters anew
gives just these two pieces. When no piece fits, the walk steps back; a bitfield
remembers failed places, so each is left at most once. The result equals that of
merging the best-scored pair again and again, in time linear in the text.

White space opens a piece and is never inside one, so words are independent and
each different word is encoded once per worker while it is remembered.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import itertools
import re
import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Words and pairs remembered in each worker process.
MEMORY_WORDS = 800_000
MEMORY_PAIRS = 500_000
# Longer words are rarely seen again.
LONGEST_REMEMBERED = 64


class PieceCoder:
    """Encodes and decodes with the vocabulary of a BPE model file with byte fallback."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pack = lambda i: i.to_bytes(4, "little")
        self.codes = {pieces[i]: pack(i) for i in plain}
        self.scores = {pieces[i]: model.get_score(i) for i in plain}
        self.bytes = {int(pieces[i][3:5], 16): pack(i) for i in range(size) if model.is_byte(i)}
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        if any(SPACE in p.lstrip(SPACE) for p in self.codes):
            raise ValueError("the model has pieces with white space inside")
        # Other equal scores would leave the merge order to position, which the pair test can't see.
        merged = [s for p, s in self.scores.items() if len(p) > 1 and p.strip(SPACE)]
        if len(set(merged)) < len(merged):
            raise ValueError("the model has pieces of equal score")
        self.known = set("".join(self.codes))
        self.matcher = ahocorasick.Automaton()
        for p in self.codes:
            self.matcher.add_word(p, (len(p) - 1, 1 << len(p)))
        self.matcher.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.raw = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in range(size):
            if model.is_byte(i):
                self.raw[i] = bytes([int(pieces[i][3:5], 16)])
            elif model.is_control(i):
                self.raw[i] = b""
        self.raw[self.unknown] = " \u2047 ".encode()
        self.spaced = {i for i in range(size) if pieces[i].startswith(SPACE)}

    def merge(self, text: str) -> list[str]:
        """Merge the neighbours whose union scores best, leftmost first, until none is a piece."""
        parts, scores = list(text), self.scores
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        waiting = [(-scores[a + b], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        heapq.heapify(waiting)
        while waiting:
            _, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue  # one of the two has merged meanwhile
            parts[i], parts[j], after[i] = a + b, "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and parts[left] + parts[right] in scores:
                    heapq.heappush(waiting, (-scores[parts[left] + parts[right]], left, parts[left], parts[right]))
        return [p for p in parts if p]

    def stable(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces anew gives these two pieces."""
        if len(self.pairs) > MEMORY_PAIRS:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def _walk(self, text: str) -> list[str]:
        """Pieces of a text whose characters all occur in the vocabulary.

        A valid encoding of the text before a place is unique, so a place that
        failed once fails whatever came before it.
        """
        # Bit n of a place is set if a piece of n characters begins there. A single
        # character always may: one that is no piece stands alone until it merges.
        fits = [2] * len(text)
        for end, (back, bit) in self.matcher.iter(text):
            fits[end - back] |= bit
        place, left, taken, failed, pairs = 0, "", [], 0, self.pairs
        while place < len(text):
            options = fits[place]
            while options:
                length = options.bit_length() - 1
                options ^= 1 << length
                stop = place + length
                if failed and failed >> stop & 1:
                    continue
                piece = text[place:stop]
                fit = pairs.get((left, piece))
                if self.stable(left, piece) if fit is None else fit:
                    fits[place] = options
                    taken.append(piece)
                    place, left = stop, piece
                    break
            else:
                failed |= 1 << place
                place -= len(taken.pop())
                left = taken[-1] if taken else ""
        return taken

    def _encode_run(self, run: str) -> bytes:
        # White space in a row merges by position, as its pieces have equal scores.
        parts = self.merge(run) if SPACE * 2 in run else self._walk(run)
        codes = self.codes
        return b"".join([codes[p] if p in codes else self._spell(p) for p in parts])

    def _spell(self, text: str) -> bytes:
        return b"".join([self.bytes[b] for b in text.encode()])

    def _encode_word(self, word: str) -> bytes:
        if self.known.issuperset(word):
            return self._encode_run(word)
        return b"".join([self._encode_run(run) if known else self._spell("".join(run))
                         for known, run in ((k, "".join(r)) for k, r in itertools.groupby(word, self.known.__contains__))])

    def _word(self, word: str) -> bytes:
        code = self.words.get(word)
        if code is None:
            code = self._encode_word(SPACE + word)
            if len(word) <= LONGEST_REMEMBERED:
                self.words[word] = code
        return code

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers, without begin and end."""
        if not text:
            return b""
        if len(self.words) > MEMORY_WORDS:
            self.words.clear()
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            try:
                return b"".join(map(self.words.__getitem__, words))
            except KeyError:
                return b"".join(map(self._word, words))
        marked = SPACE + text.replace(" ", SPACE)
        return b"".join(self._word(w[1:]) if w[1:2] != SPACE else self._encode_word(w)
                        for w in re.findall(f"{SPACE}+[^{SPACE}]*", marked))

    def encode_with_ends(self, text: str) -> bytes:
        """As ``encode``, between the begin and end ids."""
        return self.begin.to_bytes(4, "little") + self.encode(text) + self.end.to_bytes(4, "little")

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids. Control ids are dropped; each invalid byte becomes a replacement character."""
        ids = ids.tolist()
        raw = b"".join(map(self.raw.__getitem__, ids))
        first = next((i for i in ids if self.raw[i]), None)
        return (raw[1:] if first in self.spaced else raw).decode("utf-8", "replace_each_byte")


codecs.register_error("replace_each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


@functools.lru_cache(maxsize=1)
def piece_coder(model_path: str) -> PieceCoder:
    """The coder of a model file. A worker process keeps it, and the words it remembers, for its next tasks."""
    return PieceCoder(model_path)

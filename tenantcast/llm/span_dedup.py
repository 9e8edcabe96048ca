"""Removal of passages that repeat across documents.

Texts are split into sentences, long ones at words that their own hashes choose,
and every run of several consecutive sentences is hashed. Runs are joined over the whole corpus; sentences that lie in a run
which an earlier document, or an earlier place of the same text, already holds
are removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from tenantcast.llm.text_blocks import map_texts

# A sentence ends with its marks and the white space behind them, or with its line.
_SENTENCE = re.compile(r"[^.!?。！？\n]*(?:[.!?。！？]+\s*|\n\s*|$)")
# Longer sentences count as several, so texts without full stops are covered too.
PART_WORDS = 16
# A long sentence is cut after each word whose hash is the least among so many on either side.
REACH_WORDS, REACH_CHARACTERS = 4, 8
# Scripts without spaces between words, and the share of a word that one character makes.
_UNSPACED = [(0x3001, 0x30FF, 0.5), (0x3400, 0x4DBF, 0.5), (0x4E00, 0x9FFF, 0.5), (0xF900, 0xFAFF, 0.5), (0xFF01, 0xFF9F, 0.5),
             (0x20000, 0x3FFFF, 0.5), (0x0E00, 0x0FFF, 0.25), (0x1000, 0x109F, 0.25), (0x1780, 0x17FF, 0.25)]
_SHARE = np.zeros(0x110000, np.float32)
for _first, _last, _share in _UNSPACED:
    _SHARE[_first:_last + 1] = _share
_SPACE = np.array([chr(i).isspace() for i in range(0x3002)])
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size in words and hash of each word, or of each character where a script has no spaces."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower()[0] for c in text)
    chars = np.frombuffer(low.encode("utf-32-le"), np.uint32)
    space = _SPACE[np.minimum(chars, len(_SPACE) - 1)]
    begins = ~space
    begins[1:] &= space[:-1]
    share = None if text.isascii() else _SHARE[chars]
    if share is not None and share.any():
        single = share > 0
        begins |= single
        begins[1:] |= single[:-1] & ~space[1:]
    starts = np.flatnonzero(begins)
    sizes = np.ones(len(starts)) if share is None else np.where(share[starts] > 0, share[starts], 1.0)
    if not len(starts):
        return starts, sizes, starts.astype(np.uint64)
    mixed = (chars + np.uint64(1)) * _MIX
    mixed ^= mixed >> np.uint64(31)
    mixed[space] = 0
    codes = np.add.reduceat(mixed * _MIX, starts) * _MIX
    return starts, sizes, codes ^ (codes >> np.uint64(32))


def _least(codes: np.ndarray, reach: int) -> np.ndarray:
    """Whether each hash is the least among ``reach`` on either side."""
    low = codes.copy()
    for k in range(1, min(reach, len(codes) - 1) + 1):
        np.minimum(low[k:], codes[:-k], out=low[k:])
        np.minimum(low[:-k], codes[k:], out=low[:-k])
    return codes == low


def sentences(text: str) -> list[str]:
    """Sentences of a text, which give the text when joined.

    Only the words around a cut decide on it, so equal passages are cut alike
    wherever they begin.
    """
    found = [s for s in _SENTENCE.findall(text) if s]
    if not any(len(s) > 2 * PART_WORDS for s in found):
        return found
    starts, sizes, codes = _words(text)
    chosen = _least(codes, REACH_WORDS)
    if (sizes < 1).any():
        chosen &= (sizes == 1) | _least(codes, REACH_CHARACTERS)
    cuts = starts[1:][chosen[:-1]]
    ends = np.cumsum([len(s) for s in found])
    before = np.concatenate([[0.0], np.cumsum(sizes)])[np.searchsorted(starts, np.concatenate([[0], ends]))]
    long = np.diff(before) > PART_WORDS
    cuts = cuts[long[np.searchsorted(ends, cuts, "right")]]
    edges = np.union1d(ends, cuts).tolist()
    return [text[i:j] for i, j in zip([0, *edges], edges)]


def runs(parts: list[str], length: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First sentence, end and hash of each run; case and layout don't count.

    A run has ``length`` sentences, or as many more as it takes to hold ``min_words``.
    """
    words = [p.lower().split() for p in parts]
    places = np.array([i for i, w in enumerate(words) if w], np.int64)
    if len(places) < length:
        return places[:0], places[:0], places[:0]
    codes = np.array([xxh3_64_intdigest(" ".join(w)) for w in words if w], np.uint64)
    if _SHARE[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)].any():
        sizes = [_words(parts[i])[1].sum() for i in places]
    else:
        sizes = [len(w) for w in words if w]
    total = np.concatenate([[0.0], np.cumsum(sizes)])
    first = np.arange(len(places) - length + 1)
    end = np.maximum(first + length, np.searchsorted(total, total[first] + min_words))
    first, end = first[end <= len(places)], end[end <= len(places)]
    # Sums of hashes times powers of an odd number; dividing by the first power makes them independent of the place.
    powers = np.cumprod(np.full(len(places), _MIX))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    code = (sums[end] - sums[first]) * np.cumprod(np.full(len(places), _UNMIX))[first]
    return places[first], places[end - 1] + 1, (code ^ (code >> np.uint64(32))).view(np.int64)


def remove_repeated_spans(df: DataFrame, doc_id: str = "doc_id", text: str = "text", run_length: int = 3,
                          min_words: int = 15, removed: str = "n_removed") -> DataFrame:
    """``df`` with repeated passages cut from ``text`` and the number of cut sentences in ``removed``.

    A passage stays in the document with the smallest id, at its first place.
    Rows that repeat an id count as one document and keep what they share; rows
    without id come last. Null texts stay null. All other columns stay, except
    that an earlier column named ``removed`` is replaced.
    """
    def setup_runs():
        def compute(texts: pa.Array):
            return [pa.array([np.unique(runs(sentences(t or ""), run_length, min_words)[2]) for t in texts.to_pylist()],
                             pa.list_(pa.int64()))]
        return compute

    source = df.select(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("text_key"),
                       F.col(f"`{text}`").alias("text"))
    spans = (map_texts(source, "text", ["id", "text_key"], "codes array<long>", setup_runs)
             .select("id", "text_key", F.explode("codes").alias("code")))
    # One row per run, combined before the shuffle, tells where it occurs first.
    first = (spans.groupBy("code").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"), F.count("id").alias("named"))
             .filter((F.col("first") != F.col("last")) | (F.col("named").between(1, F.col("n") - 1))).select("code", "first"))
    later = (spans.join(first, "code").filter(~F.col("id").eqNullSafe(F.col("first")))
             .groupBy("id", "text_key").agg(F.collect_set("code").alias("later_codes")))

    def setup_cut():
        def compute(texts: pa.Array, later: pa.Array):
            cut, counts = [], []
            for t, known in zip(texts.to_pylist(), later.to_pylist()):
                parts = sentences(t or "")
                places, ends, codes = runs(parts, run_length, min_words)
                again = np.ones(len(codes), bool)
                again[np.unique(codes, return_index=True)[1]] = False
                if known:
                    again |= np.isin(codes, np.array(known, np.int64))
                gone = np.zeros(len(parts) + 1, np.int64)
                np.add.at(gone, places[again], 1)
                np.add.at(gone, ends[again], -1)
                gone = np.cumsum(gone)[:-1] > 0
                cut.append(None if t is None else "".join(p for p, g in zip(parts, gone) if not g) if gone.any() else t)
                counts.append(int(gone.sum()))
            return pa.array(cut, pa.string()), counts
        return compute

    others = [c for c in df.columns if c not in (text, removed)]
    keyed = df.withColumns({"span_id": F.col(f"`{doc_id}`"), "span_text_key": F.xxhash64(F.col(f"`{text}`"))})
    joined = keyed.join(later, F.col("span_id").eqNullSafe(F.col("id")) & (F.col("span_text_key") == F.col("text_key")), "left")
    joined = joined.select(*[keyed[c] for c in df.columns if c != removed], "later_codes")
    done = map_texts(joined, text, others, f"`{text}` string, `{removed}` long", setup_cut, also=["later_codes"])
    return done.select(*[F.col(f"`{c}`") for c in df.columns if c != removed], F.col(f"`{removed}`"))

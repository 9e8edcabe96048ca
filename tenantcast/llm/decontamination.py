"""Finding documents that contain test items, a bounded number of edits apart.

Pigeonhole edit matching: an item with a budget of k edits is cut into k + 1
pieces, of which at least one must occur unchanged in any match. An Aho-Corasick
automaton finds all pieces in one pass over a document, and Myers' bit-parallel
distance verifies the text around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenantcast.llm.text_blocks import map_texts

_WORD = re.compile(r"\w+")
# Characters of test items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def normalise(text: str) -> str:
    """Lower-case words with one space between; marks and layout don't count."""
    return " ".join(_WORD.findall(text.lower()))


def least_distance(pattern: str, text: str) -> int:
    """Fewest edits between ``pattern`` and any part of ``text`` (Myers, 1999)."""
    size = len(pattern)
    full, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    up, down, score = full, 0, size
    best = score
    for c in text:
        same = places.get(c, 0)
        flat = (((same & up) + up) ^ up) | same | down
        plus, minus = down | ~(flat | up) & full, up & flat
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
            best = min(best, score)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~((same | down) | plus) & full, plus & (same | down)
    return best


class ItemMatcher:
    """Finds items, each within its share of edits."""

    def __init__(self, items: Sequence[tuple[str, str]], edit_share: float):
        self.items, pieces = [], {}
        for key, text in items:
            text = normalise(text)
            if not text:
                continue
            edits = int(len(text) * edit_share)
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:stop], []).append((len(self.items), stop))
            self.items.append((key, text, edits))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, uses)
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[str, int]]:
        """Key and distance of every item that the text contains."""
        if not self.items:
            return
        text = normalise(text)
        begins: dict[int, set[int]] = {}
        for end, uses in self.pieces.iter(text):
            for item, stop in uses:
                begins.setdefault(item, set()).add(end + 1 - stop)
        for item, starts in begins.items():
            key, wanted, edits = self.items[item]
            best, seen = edits + 1, -1
            for start in sorted(starts):
                # Hits close together lie in one window.
                if start <= seen:
                    continue
                seen = start + edits
                window = text[max(start - edits, 0):seen + len(wanted) + edits]
                if wanted in window:
                    best = 0
                    break
                best = min(best, least_distance(wanted, window))
            if best <= edits:
                yield key, best


def find_test_items(df: DataFrame, items: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                    item_key: str = "item_id", item_text: str = "text", edit_share: float = 0.06,
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each test item that a row's whole text contains.

    Returns the ``keep`` columns, ``leaks``: an array of (item, distance), empty
    for clean rows. ``edit_share`` is the allowed edits per character of the item.
    Items go to the executors in blocks of at most about ``block_chars``
    characters, each compared with all documents, so no broadcast grows with the
    items. Null and empty texts and items match nothing; repeated items report once.
    """
    wanted = items.select(F.col(f"`{item_key}`").cast("string").alias("key"), F.col(f"`{item_text}`").alias("item")).dropna().distinct()
    total = wanted.agg(F.sum(F.length("item"))).first()[0] or 0
    blocks = total // block_chars + 1
    context, found = df.sparkSession.sparkContext, None
    kind = pa.list_(pa.struct([("item", pa.string()), ("distance", pa.int32())]))
    for block in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        shared = context.broadcast([(r["key"], r["item"]) for r in rows])

        def setup(shared=shared):
            matcher = ItemMatcher(shared.value, edit_share)

            def match(texts: pa.Array, earlier: pa.Array | None = None):
                found = [[{"item": k, "distance": d} for k, d in matcher.find(t or "")] for t in texts.to_pylist()]
                if earlier is not None:
                    found = [old + new for old, new in zip(earlier.to_pylist(), found)]
                return [pa.array(found, kind)]

            return match

        result = "leaks array<struct<item:string,distance:int>>"
        if found is None:
            last = blocks == 1
            found = map_texts(df, text, list(keep) if last else list(dict.fromkeys([*keep, text])), result, setup)
        else:
            found = map_texts(found, text, list(dict.fromkeys([*keep, text])), result, setup, also=["leaks"])
    return found.select(*[F.col(f"`{c}`") for c in keep], "leaks")

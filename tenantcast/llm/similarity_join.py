"""Exact n-gram Jaccard join of whole texts, and the classes of documents it links.

Two sets with a Jaccard similarity of t differ in a bounded number of n-grams.
Each band of set sizes gets a partition of the n-gram universe into more segments
than that number, so two similar sets agree fully in at least one segment; the
hash of a segment's content is a signature, and sets that share one are verified
exactly. The signatures a set really needs are chosen by cost:

* A set that may differ from a partner in d n-grams leaves out all but d + 1 of
  its signatures, the most frequent ones first. Frequencies come from a bounded
  sample and serve only as a common order, so any sample gives the same links.
* In the lowest band, where only one n-gram may differ, halves of a set would say
  little; there the whole set and its one-deletion neighbours are indexed instead.

Links are found in steps, so that no group of near copies is ever expanded into
pairs: first every set is compared with two leaders per signature, then, in a few rounds, with those leaders of other
components that look most like it, and only sets of still different components are compared with each other. The
rounds end as soon as they have nothing left to compare. Before any n-grams are read, parity sketches rule
pairs out: each n-gram flips one bit, so two sketches differ in no more bits than their sets differ in n-grams. One
of 256 bits is cheap to compare; another has at least a bit for each n-gram and tells large sets apart as well as small ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from tenantcast.llm.text_blocks import map_texts
from tenantcast.operators.components import connected_components
from tenantcast.operators.relational import checked_broadcast
from tenantcast.session import new_work_dir

# Texts whose signatures are counted to find frequent ones, and how many
# of them must share a signature.
SAMPLE_TEXTS = 5_000
FREQUENT = 4

# Times that sets are compared with leaders of other components before all that are still apart meet.
ROUNDS = 3

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes."""
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(32)


def distinct(codes: np.ndarray) -> np.ndarray:
    """Sorted codes without repeats; for short arrays several times faster than ``np.unique``."""
    codes = np.sort(codes)
    return codes[np.append(True, codes[1:] != codes[:-1])] if len(codes) else codes


def shingles(text: str, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text is one run.

    Words lie between ASCII white space; A to Z count as lower case.
    """
    words = text.encode().lower().split()
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(codes):
        return codes
    count = max(len(codes) - length + 1, 1)
    out = np.full(count, min(len(codes), length), np.uint64)
    for k in range(min(length, len(codes))):
        out = mix((out ^ codes[k:count + k]) * _ODD)
    return distinct(out)


@dataclass
class SignatureScheme:
    """Signatures for a similarity of at least ``percent`` / 100."""

    percent: int
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # ascending
    level: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # 1 to 62, higher for more frequent ones

    def difference(self, a: int, b: int) -> int:
        """Most elements that only one of two similar sets of these sizes may have."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Number and last size of the bands in which a set may meet a partner.

        The lowest holds the sizes that may differ in one element at most; each
        other one reaches to twice the last size of the one before.
        """
        top = 1
        while self.difference(top + 1, top + 1) <= 1:
            top += 1
        out, band = [], 0
        while True:
            if top >= size:
                out.append((band, top))
                if top >= self.largest_partner(size):
                    return out
            band, top = band + 1, top * 2

    def signatures(self, codes: np.ndarray) -> np.ndarray:
        found = []
        for band, top in self.bands(len(codes)):
            base = mix(np.array([band + 1], np.uint64))[0]
            if band == 0:
                whole = mix(codes).sum(dtype=np.uint64)
                found.append(mix(np.append(whole - mix(codes), whole) ^ base))
                continue
            most = self.difference(top, top)
            segments = most + 1 + most // 4
            place = (mix(codes ^ base) % np.uint64(segments)).astype(np.int64)
            content = np.zeros(segments, np.uint64)
            np.add.at(content, place, mix(codes))
            signs = mix(content + np.arange(segments, dtype=np.uint64) * _ODD ^ base)
            # The common order: frequent signatures last, segments without content at the end.
            order = signs >> np.uint64(6)
            if len(self.frequent):
                at = np.minimum(np.searchsorted(self.frequent, signs), len(self.frequent) - 1)
                order |= np.where(self.frequent[at] == signs, self.level[at], np.uint64(0)) << np.uint64(58)
            order[content == 0] = order[content == 0] >> np.uint64(6) | np.uint64(63 << 58)
            needed = self.difference(len(codes), min(self.largest_partner(len(codes)), top)) + 1
            found.append(signs[np.argsort(order)[:needed]])
        return distinct(np.concatenate(found))


def _describe_sets(texts: DataFrame, scheme: SignatureScheme, length: int, keep: Sequence[str] = ()) -> DataFrame:
    """Identity, size, sketch and signatures of every text's set beside its ``keep`` columns."""
    shared = texts.sparkSession.sparkContext.broadcast(scheme)

    def setup():
        scheme = shared.value

        def compute(texts: pa.Array):
            sets = [shingles(t or "", length) for t in texts.to_pylist()]
            check = [int(mix(mix(s) ^ _ODD).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets]
            signs = [scheme.signatures(s).view(np.int64) if len(s) else s.view(np.int64) for s in sets]
            sketches = [_sized_parity(s) for s in sets]
            short = np.array([np.bitwise_xor.reduce(sketch.reshape(-1, 4)) for sketch in sketches])  # folded to 256 bits
            return ([_code(s) for s in sets], check, [len(s) for s in sets], *short.T,
                    pa.array(sketches, pa.list_(pa.int64())), pa.array(signs, pa.list_(pa.int64())))

        return compute

    return map_texts(texts, "text", keep, "set_code long, set_check long, n long, " + ", ".join(f"{p} long" for p in PARITY)
                     + ", sketch array<long>, signatures array<long>", setup)


PARITY = [f"parity_{i}" for i in range(4)]


def _parity(codes: np.ndarray, width: int = 256) -> np.ndarray:
    """Sketch of a set: whether an odd number of its elements falls on each of ``width`` bits, as longs."""
    bits = (mix(codes * np.uint64(3)) % np.uint64(width)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=width).astype(np.uint8) & 1).view(np.int64)


def _sized_parity(codes: np.ndarray) -> np.ndarray:
    """Sketch of 256 bits times a power of two, with at least a bit for each element."""
    return _parity(codes, 256 << (max(len(codes), 256) - 1).bit_length() - 8)


def _sketches_apart() -> Column:
    """Number of bits in which the sized sketches of a and b differ. The longer is folded to the length of the
    other, at most once for sets that may be similar."""
    length = F.least(F.size("a.sketch"), F.size("b.sketch"))

    def folded(side: str, i: Column) -> Column:
        words = F.col(f"{side}.sketch")
        return F.get(words, i).bitwiseXOR(F.when(F.size(words) > length, F.get(words, i + length)).otherwise(F.lit(0)))

    return F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0),
                       lambda total, i: total + F.bit_count(folded("a", i).bitwiseXOR(folded("b", i))))


def _short_sketches_apart() -> Column:
    """Number of bits in which the short sketches of a and b differ."""
    return sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITY), F.lit(0))


def _may_be_similar(percent: int) -> Column:
    """False for pairs of sets, a and b, that their sizes and sketches rule out."""
    most = (F.col("a.n") + F.col("b.n")) * (100 - percent)
    return ((_short_sketches_apart() * (100 + percent) <= most) & (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
            & (_sketches_apart() * (100 + percent) <= most))


def _code(codes: np.ndarray) -> int:
    """One half of a set's identity, enough to find candidates by."""
    return int(mix(codes).sum(dtype=np.uint64).view(np.int64)) if len(codes) else 0


def _frequent_signatures(texts: DataFrame, count: int, percent: int, length: int) -> SignatureScheme:
    """Scheme whose order knows the signatures that many sampled texts share."""
    every = max(count // SAMPLE_TEXTS, 1)
    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)
    counted = (_describe_sets(sample, SignatureScheme(percent), length).select(F.explode("signatures").alias("signature")).groupBy("signature").agg(F.count("*").alias("n"))
               .filter(F.col("n") >= FREQUENT).toPandas())
    signs = counted["signature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(signs)
    level = np.minimum(2 * np.log2(counted["n"].to_numpy(float)[order]), 62).astype(np.uint64) if len(order) else signs
    return SignatureScheme(percent, signs[order], level)


def similar_documents(df: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 4, percent: int = 85) -> DataFrame:
    """Class of every document under links of similar n-gram sets.

    Two documents are linked if 100 * intersection >= ``percent`` * union of their
    sets of ``length``-word n-grams. Returns one row per input row: the id,
    ``n_shingles`` (size of its set) and ``component_id`` (smallest id that links
    reach, its own included). Null texts and texts without words have no
    n-grams and no links. Rows that repeat an id count as one document; rows
    without id link others and get the smallest id of their class, null if it has none.
    Intermediate tables go to the session's shared folder.
    """
    spark = df.sparkSession
    work = new_work_dir(spark, "similar-documents")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = df.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{text}`")).alias("text_key"))

    scheme = _frequent_signatures(texts.select("text"), texts.count(), percent, length)
    sets = saved(_describe_sets(texts, scheme, length, ["id", "text_key"]), "sets")
    identity = ["set_code", "set_check", "n"]
    traits = ["set_code", "n", *PARITY, "sketch"]
    # Equal sets are one vertex; one of their texts stands for them.
    vertices = saved(sets.filter("n > 0").groupBy(*identity, *PARITY)
                     .agg(F.min(F.struct("id", "text_key")).alias("own"), F.min("id").alias("low_id"), F.first("sketch").alias("sketch"))
                     .select(*identity, *PARITY, "low_id", "sketch", "own.*"), "vertices")

    rows = sets.select(F.explode("signatures").alias("signature"), "set_code")
    repeated = rows.groupBy("signature").agg(F.count("*").alias("rows")).filter("rows > 1").select("signature")
    shared = saved(rows.join(repeated, "signature", "left_semi").distinct(), "shared")
    leaders = (shared.groupBy("signature").agg(F.min("set_code").alias("first"), F.max("set_code").alias("last")).filter("first < last")
               .select("signature", F.explode(F.array("first", "last")).alias("leader")))
    met = shared.join(leaders, "signature").filter("set_code != leader").select("set_code", "leader").distinct()
    a, b = (vertices.select(*traits).alias(side) for side in "ab")

    def with_leaders(met: DataFrame, *choice: Column) -> DataFrame:
        """Pairs of each set with two of the leaders that it may resemble, so n-grams travel twice at most."""
        chosen = (met.alias("met").join(a, F.col("met.leader") == F.col("a.set_code")).join(b, F.col("met.set_code") == F.col("b.set_code"))
                  .filter(_may_be_similar(percent)).groupBy("met.set_code").agg(F.array_compact(F.array(*choice)).alias("leaders"))
                  .select("set_code", F.explode("leaders").alias("leader")))
        return chosen.select(F.least("leader", "set_code").alias("a"), F.greatest("leader", "set_code").alias("b")).distinct()

    compared = saved(with_leaders(met, F.min("leader"), F.max("leader")), "leader-pairs")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """Edges between the vertices of those pairs that are similar."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_code")).distinct()
        chosen = vertices.join(wanted, "set_code", "left_semi").select("id", "text_key")
        held = texts.join(checked_broadcast(chosen), texts["id"].eqNullSafe(chosen["id"]) & (texts["text_key"] == chosen["text_key"]))

        def setup():
            def compute(texts: pa.Array):
                sets = [shingles(t, length) for t in texts.to_pylist()]
                return [_code(s) for s in sets], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            return compute

        # An id with one text may have it in several rows.
        found = map_texts(held.select(texts["text"]), "text", [], "set_code long, codes array<long>", setup).dropDuplicates(["set_code"])
        a, b = (found.select(F.col("set_code").alias(x), F.col("codes").alias(f"codes_{x}")) for x in "ab")
        common = F.size(F.array_intersect("codes_a", "codes_b"))
        together = F.size("codes_a") + F.size("codes_b")
        return saved(pairs.join(b, "b").join(a, "a").filter(common * (100 + percent) >= together * percent)
                     .select(F.col("a").alias("src"), F.col("b").alias("dst")), f"{name}-links")

    near = links(compared, "leader")
    nodes = vertices.select(F.col("set_code").alias("v")).distinct()
    found = connected_components(nodes, near)

    def joined(found: DataFrame, more: DataFrame) -> DataFrame:
        """Components after ``more`` links are added."""
        if more.isEmpty():
            return found
        known = found.filter("v != component").select(F.col("v").alias("src"), F.col("component").alias("dst"))
        return connected_components(nodes, known.unionByName(more))

    def unsettled(rows: DataFrame, found: DataFrame) -> DataFrame:
        """Rows of signatures that different components share, with a set of the lowest and of the highest one."""
        placed = rows.join(found.select(F.col("v").alias("set_code"), "component"), "set_code")
        ends = placed.groupBy("signature").agg(*[f(F.struct("component", "set_code")).alias(end) for f, end in ((F.min, "low"), (F.max, "high"))])
        return placed.join(ends.filter("low.component < high.component"), "signature")

    # Sets that share a signature but no component yet may still be similar. Members of a group of near copies resemble
    # some of its sets more than others, so each is compared with the nearest even and the nearest odd leader.
    nearest = [F.min_by("leader", F.when(F.pmod("leader", F.lit(2)) == half, _short_sketches_apart())) for half in (0, 1)]
    rows = shared
    for step in (f"round-{n}" for n in range(ROUNDS)):
        apart = saved(unsettled(rows, found), f"{step}-apart")
        rows = apart.select("signature", "set_code")
        others = apart.select("set_code", "component", F.explode(F.array("low", "high")).alias("leader")).filter("component != leader.component")
        others = others.select("set_code", F.col("leader.set_code").alias("leader")).distinct()
        known = compared.select(F.col("a").alias("set_code"), F.col("b").alias("leader")).union(compared.select("b", "a"))
        pairs = saved(with_leaders(others.join(known, ["set_code", "leader"], "left_anti"), *nearest), f"{step}-pairs")
        if pairs.isEmpty():  # every later round would find the same
            break
        compared = compared.unionByName(pairs)
        found = joined(found, links(pairs, step))
    apart = saved(unsettled(rows, found).select("signature", "set_code", "component"), "still-apart")
    apart = apart.join(vertices.select(*traits), "set_code")
    rest = (apart.alias("a").join(apart.alias("b"), (F.col("a.signature") == F.col("b.signature")) & (F.col("a.set_code") < F.col("b.set_code"))
                                  & (F.col("a.component") != F.col("b.component")) & _may_be_similar(percent))
            .select(F.col("a.set_code").alias("a"), F.col("b.set_code").alias("b")).distinct().join(compared, ["a", "b"], "left_anti"))
    rest = saved(rest, "other-pairs")
    if not rest.isEmpty():
        found = joined(found, links(rest, "other"))
    placed = vertices.join(found, F.col("set_code") == F.col("v")).select(*identity, "low_id", "component")
    lowest = placed.groupBy("component").agg(F.min("low_id").alias("component_id"))
    classes = placed.join(lowest, "component").select(*identity, "component_id")
    return (sets.join(classes, identity, "left")
            .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))

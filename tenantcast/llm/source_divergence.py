"""How the words of each source differ from those of its language's other sources.

Documents are cut into terms by one byte table: it lowers A-Z and turns every
other ASCII character but letters into a space. Each document's counts are added up
per source inside the task, so the shuffle carries one row per source and term of
a task. Shares are smoothed, whole numbers in billionths and computed exactly.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tenantcast.session import new_work_dir

# Lower-case letters stay, as do all bytes of characters beyond ASCII.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
SPLIT_BYTES = 1 << 20  # of a text, split at once
HELD_TERMS = 400_000  # counts that a task holds before it passes them on
BLOCK_TERMS = 4096  # terms compared in one call, about
TILE_SOURCES = 256  # sources on each side of one call, about

COUNTS = "lang string, source string, term string, n long, docs long"

# The same audit in plain SQL, for comparison on small tables.
AUDIT_SQL = Path(__file__).with_name("source_divergence.sql").read_text()


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a text given as UTF-8."""
    plain, counts, start = text.translate(TERM_BYTES), Counter(), 0
    while start < len(plain):
        stop = plain.find(b" ", start + SPLIT_BYTES)
        stop = len(plain) if stop < 0 else stop
        counts.update(plain[start:stop].split())
        start = stop
    return counts


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences and documents of each term, by language and source.

    Tasks give partial counts, so a term may have several rows. Every source has
    a row with an empty term, also if its documents hold none.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    texts = documents.select(*columns, F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))

    def run(batches):
        held: dict[tuple, tuple[Counter, Counter]] = {}

        def passed_on():
            for (lang, source), (n, docs) in held.items():
                terms = pa.array([b"", *n], pa.binary()).cast(pa.string())
                same = [pa.array([x], pa.string()).take(pa.array(np.zeros(len(terms), np.int64))) for x in (lang, source)]
                yield pa.RecordBatch.from_arrays(
                    [*same, terms, pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, n)], pa.int64())],
                    names=["lang", "source", "term", "n", "docs"])
            held.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                n, docs = held.setdefault((lang, source), (Counter(), Counter()))
                before, found = len(n), term_counts(text)
                n.update(found)
                docs.update(found.keys())
                size += len(n) - before
                if size > HELD_TERMS:
                    yield from passed_on()
                    size = 0
        yield from passed_on()

    return texts.mapInArrow(run, COUNTS)


def _share(n: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """One more than the smoothed share of ``n``, in whole billionths."""
    exact = "decimal(28,0)"
    above = (n + smoothing).cast(exact) * F.lit(10 ** 9).cast("decimal(10,0)")
    below = F.greatest(total + terms * smoothing, F.lit(1)).cast(exact)
    return F.call_function("div", above, below).cast("long") + 1


def _distances(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Summed differences of shares between the sources of one block of terms.

    Rows without a term hold a source's share of terms that it lacks.
    """
    lang, _, low, high = (k.as_py() for k in key)
    base = table.filter(table["term"].is_null())
    rows = table.filter(table["term"].is_valid())
    sources = base["source"].to_pylist()
    place = {s: i for i, s in enumerate(sources)}
    terms = rows["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(base["share"].to_numpy()[:, None], len(terms.dictionary), 1)
    shares[[place[s] for s in rows["source"].to_pylist()], terms.indices.to_numpy()] = rows["share"].to_numpy()
    tile = base["tile"].to_numpy()
    left, right, value = [], [], []
    for i in np.flatnonzero(tile == low):
        others = np.flatnonzero(tile == high)
        others = others[others > i] if low == high else others
        left += [sources[i]] * len(others)
        right += [sources[j] for j in others]
        value.append(np.abs(shares[others] - shares[i]).sum(1))
    return pa.table({"lang": pa.array([lang] * len(left), pa.string()), "source": pa.array(left, pa.string()),
                     "item": pa.array(right, pa.string()), "value": np.concatenate([np.zeros(0, np.int64), *value])})


def _pairs(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Distance of every two sources of a language, in both directions.

    Terms are dealt into blocks and sources into tiles, each of bounded size; a
    call compares two tiles over one block.
    """
    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    tiles = F.ceil(F.col("sources") / TILE_SOURCES)
    tile = F.pmod(F.xxhash64("source"), tiles).alias("tile")
    held = terms.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "share", tile, tiles.alias("tiles"))
    lacking = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source",
                             F.lit(None).cast("string").alias("term"), F.col("lacking").alias("share"), tile, tiles.alias("tiles"))
    dealt = held.unionByName(lacking).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    parts = (dealt.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
             .select("lang", "block", "low", "high", "source", "term", "share", "tile")
             .groupBy("lang", "block", "low", "high")
             .applyInArrow(_distances, "lang string, source string, item string, value long"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return (parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", both.alias("pair"), "value").select("lang", "pair.source", "pair.item", "value"))


def audit_sources(documents: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50) -> DataFrame:
    """Rank, for each source of a language, the other sources by distance and its own telling terms.

    Terms in fewer than ``min_docs`` documents of a language are left out.
    ``part`` is 'pair' (``item`` a source, ``value`` the summed difference of all
    terms' shares) or 'term' (``item`` one of the ``top_terms`` terms whose share
    exceeds the language's most, ``value`` the excess). Null texts, languages and sources count
    as empty ones, repeated rows as documents of their own; no documents give no rows.
    Other columns are ignored. Kept terms are stored in the shared folder.
    """
    of_term = Window.partitionBy("lang", "term")
    counts = (count_terms(documents).repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .withColumns({"lang_n": F.sum("n").over(of_term), "lang_docs": F.sum("docs").over(of_term),
                            "first": F.row_number().over(of_term.orderBy("source")) == 1})
              .filter((F.col("lang_docs") >= min_docs) | (F.col("term") == "")))
    stored = f"{new_work_dir(documents.sparkSession, 'source-terms')}/terms"
    counts.drop("docs", "lang_docs").write.parquet(stored)
    counts = documents.sparkSession.read.parquet(stored)

    of_lang = Window.partitionBy("lang")
    sources = (counts.groupBy("lang", "source")
               .agg(F.sum("n").alias("total"), F.count_if(F.col("first") & (F.col("term") != "")).alias("first_terms"))
               .select("lang", "source", "total", F.sum("total").over(of_lang).alias("lang_total"),
                       F.sum("first_terms").over(of_lang).alias("terms"), F.count("source").over(of_lang).alias("sources"))
               .withColumn("lacking", _share(F.lit(0), F.col("total"), F.col("terms"), smoothing)))
    terms = (counts.filter((F.col("term") != "") & (F.col("n") > 0)).join(sources, ["lang", "source"])
             .withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms"), smoothing)))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    excess = F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing)
    telling = (terms.select("lang", "source", F.col("term").alias("item"), excess.alias("value")).filter("value > 0")
               .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top_terms))
    near = _pairs(terms, sources).withColumn("rank", F.row_number().over(ranked))
    columns = ["item", "value", "rank"]
    return (near.select("lang", "source", F.lit("pair").alias("part"), *columns)
            .unionByName(telling.select("lang", "source", F.lit("term").alias("part"), *columns)))

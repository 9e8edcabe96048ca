"""Toxicity scores from a linear classifier over character n-grams.

Presence features are scaled by their naive Bayes log-count ratio between toxic
and other texts, then weighed by logistic regression. Only n-grams whose ratio
stands clear of chance are kept, so long harmless texts gather no noise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenantcast.llm.ngrams import buckets, fold, labelled_sample
from tenantcast.llm.text_blocks import map_texts, text_bytes
from tenantcast.session import new_work_dir

LENGTHS = (3, 4, 5, 6)
BITS = 21
# Most labelled texts that training reads.
SAMPLE_ROWS = 12000
# Tasks that count their n-grams.
TASKS = 6


@dataclass
class ToxicityModel:
    chosen: np.ndarray  # buckets of the kept n-grams, ascending
    weights: np.ndarray  # logistic weight times log-count ratio
    bias: float

    def found(self, data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature) of each kept n-gram that a text holds, once. ``known`` flags kept buckets."""
        folded, pairs = fold(data), []
        for n in LENGTHS:
            codes = buckets(folded, offsets, n, BITS)
            places = np.flatnonzero(known[codes])
            texts = np.searchsorted(offsets, places, "right") - 1
            pairs.append(texts * len(self.chosen) + np.searchsorted(self.chosen, codes[places]))
        pairs = np.unique(np.concatenate(pairs))
        return pairs // max(len(self.chosen), 1), pairs % max(len(self.chosen), 1)

    def known(self) -> np.ndarray:
        flags = np.zeros(1 << BITS, bool)
        flags[self.chosen] = True
        return flags

    def scores(self, data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> np.ndarray:
        texts, features = self.found(data, offsets, known)
        sums = np.bincount(texts, self.weights[features], len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(sums, -40, 40)))


def count_ngrams(texts: Sequence[bytes], labels: Sequence[int]) -> np.ndarray:
    """How many texts of label 0, of label 1 hold each n-gram."""
    held = np.zeros((2, 1 << BITS), np.uint32)
    for text, label in zip(texts, labels):
        folded, ends = fold(np.frombuffer(text, np.uint8)), np.array([0, len(text)])
        held[label, np.unique(np.concatenate([buckets(folded, ends, n, BITS) for n in LENGTHS]))] += 1
    return held


def choose_ngrams(held: np.ndarray, sizes: np.ndarray, features: int = 600, certainty: float = 4.5) -> ToxicityModel:
    """A model that holds the most telling n-grams, each with its log-count ratio as weight.

    ``held`` comes from ``count_ngrams``, ``sizes`` counts the texts of either label.
    ``features`` is the most n-grams kept, ``certainty`` how many standard errors
    their log-count ratio must lie from 0.
    """
    ratio = np.log((held[1] + 1) / (sizes[1] + 2)) - np.log((held[0] + 1) / (sizes[0] + 2))
    clear = np.abs(ratio) / np.sqrt(1 / (held[1] + 1) + 1 / (held[0] + 1))
    clear[0] = 0
    best = np.argsort(-clear, kind="stable")[:features]
    chosen = np.sort(best[clear[best] >= certainty])
    return ToxicityModel(chosen, ratio[chosen], 0.0)


def held_features(model: ToxicityModel, texts: Sequence[bytes]) -> list[np.ndarray]:
    """Numbers of the model's n-grams that each text holds."""
    known = model.known()
    return [model.found(np.frombuffer(text, np.uint8), np.array([0, len(text)]), known)[1] for text in texts]


def weigh_ngrams(model: ToxicityModel, present: Sequence[np.ndarray], labels: np.ndarray, penalty: float = 1.0) -> ToxicityModel:
    """Penalised logistic regression on the n-grams that each text holds, scaled by their log-count ratios."""
    rows = np.zeros((len(present), len(model.chosen) + 1), np.float32)
    rows[:, -1] = 1
    for row, features in zip(rows, present):
        row[features] = model.weights[features]
    weights = np.zeros(rows.shape[1])
    shrink = np.full(len(weights), penalty)
    shrink[-1] = 1e-3
    for _ in range(12):  # Newton steps
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + shrink * weights
        bend = (rows * (chance * (1 - chance) + 1e-6)[:, None].astype(np.float32)).T @ rows + np.diag(shrink)
        weights -= np.linalg.solve(bend, slope)
    return ToxicityModel(model.chosen, weights[:-1] * model.weights, float(weights[-1]))


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` different labelled texts, chosen by content hash.

    Label 1 marks toxic texts, 0 others. Rows without text or label teach
    nothing; without any others, all texts score 0.5. Tasks count n-grams and
    look up the chosen ones, so no text reaches the driver: it holds ``TASKS``
    tables of counts, then the numbers of the n-grams in each sampled text.
    """
    spark = labelled.sparkSession
    work = new_work_dir(spark, "labelled")
    labelled_sample(labelled, text, label, sample_rows).write.parquet(work)
    sample = spark.read.parquet(work).select(F.col("text").cast("binary"), F.col("label").cast("int"))

    def count(batches):
        held, sizes = np.zeros((2, 1 << BITS), np.uint32), np.zeros(2, np.int64)
        for batch in batches:
            labels = batch.column(1).to_pylist()
            held += count_ngrams(batch.column(0).to_pylist(), labels)
            sizes += np.bincount(labels, minlength=2)
        yield pa.RecordBatch.from_pydict({"held": [held.tobytes()], "sizes": [sizes.tolist()]})

    held, sizes = np.zeros((2, 1 << BITS), np.uint32), np.zeros(2, np.int64)
    for row in sample.coalesce(TASKS).mapInArrow(count, "held binary, sizes array<long>").toLocalIterator():
        held += np.frombuffer(row["held"], np.uint32).reshape(held.shape)
        sizes += np.array(row["sizes"])
    if not sizes.sum():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    model = choose_ngrams(held, sizes)

    def look_up(batches):
        for batch in batches:
            present = held_features(model, batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(present, pa.list_(pa.int32())), batch.column(1)], names=["present", "label"])

    found = sample.mapInArrow(look_up, "present array<int>, label int").toArrow()
    return weigh_ngrams(model, [np.array(p, np.int64) for p in found["present"].to_pylist()], found["label"].to_numpy())


def score_toxicity(df: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``score`` (0 to 1) of every row's whole text beside its ``keep`` columns.

    Null and empty texts get the score of a text without any telling n-gram.
    Other columns are left out; repeated rows get repeated results.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def setup():
        model = shared.value
        known = model.known()

        def score(texts: pa.Array):
            return [model.scores(*text_bytes(texts), known)]

        return score

    return map_texts(df, text, keep, "score double", setup)

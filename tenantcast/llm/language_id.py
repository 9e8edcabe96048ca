"""Language identification with averaged hashed subword embeddings.

Each byte n-gram of a text has a small embedding; their average goes through a
linear softmax, trained by stochastic gradient descent. Because both steps are
linear, embeddings and output weights are multiplied once after training, and a
text costs one table look-up per n-gram. Probabilities are calibrated on texts
left out of training, which also set the score below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenantcast.llm.ngrams import balanced_sample, buckets, fold
from tenantcast.llm.text_blocks import map_texts, text_bytes

UNKNOWN = "und"
LENGTHS = (2, 3, 4)
BITS = 16
# Most labelled texts that training reads.
SAMPLE_ROWS = 2000


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # per bucket: a logit for each language, then 1 to count n-grams
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean logits of every text; zeros for texts without n-grams."""
        folded, filled = fold(data), offsets[1:] > offsets[:-1]
        sums = np.zeros((len(offsets) - 1, self.table.shape[1]), np.float64)
        if filled.any():
            for n in LENGTHS:
                sums[filled] += np.add.reduceat(self.table[buckets(folded, offsets, n, BITS)], offsets[:-1][filled], axis=0)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1)

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        odds = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _features(texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text and their share of its n-grams."""
    out = []
    for text in texts:
        data = fold(np.frombuffer(text.encode(), np.uint8))
        ends = np.array([0, len(data)])
        found = np.concatenate([buckets(data, ends, n, BITS) for n in LENGTHS])
        ids, counts = np.unique(found[found > 0], return_counts=True)
        out.append((ids.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)[:, None]))
    return out


def fit_language_model(rows: Sequence[tuple[str, str]], dimensions: int = 16, epochs: int = 4, rate: float = 0.5,
                       rejected_share: float = 0.002, seed: int = 7) -> LanguageModel:
    """Learn from (text, language) rows. One row in five is kept for calibration.

    Every text also contributes a short random excerpt, so that short texts
    get honest scores. ``rejected_share`` is the share of rightly labelled
    calibration texts that rejection may cost. Without rows, all texts are rejected.
    """
    if not rows:
        return LanguageModel([UNKNOWN], np.ones((1 << BITS, 2), np.float32), reject_below=2.0)
    random = np.random.default_rng(seed)
    languages = sorted({language for _, language in rows})
    texts, targets = [], []
    for text, language in rows:
        start = int(random.integers(0, max(len(text) - 20, 1)))
        texts += [text, text[start:start + int(random.integers(10, 200))]]
        targets += [languages.index(language)] * 2
    features, targets = _features(texts), np.array(targets)
    held = (np.arange(len(texts)) // 2) % 5 == 4
    embeddings = random.uniform(-1 / dimensions, 1 / dimensions, (1 << BITS, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(languages)), np.float32)
    order = np.flatnonzero(~held) if (~held).any() else np.arange(len(texts))
    steps, step = epochs * len(order), 0
    for _ in range(epochs):
        for i in random.permutation(order):
            ids, share = features[i]
            pace, step = rate * (1 - step / steps), step + 1
            if not len(ids):
                continue
            hidden = (embeddings[ids] * share).sum(axis=0)
            logits = hidden @ weights
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[targets[i]] -= 1
            back = weights @ error
            weights -= pace * np.outer(hidden, error)
            embeddings[ids] -= pace * share * len(ids) ** 0.5 * back
    table = np.concatenate([embeddings @ weights, np.ones((1 << BITS, 1), np.float32)], axis=1)
    table[0] = 0
    model = LanguageModel(languages, table)
    tested = np.flatnonzero(held & np.array([len(ids) > 0 for ids, _ in features]))
    if len(tested):
        logits = np.array([(table[features[i][0], :-1] * features[i][1]).sum(axis=0) for i in tested])
        truth = targets[tested]

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()

        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
        found = model.probabilities(logits)
        right = found.argmax(axis=1) == truth
        if right.any():
            model.reject_below = float(np.quantile(found.max(axis=1)[right], rejected_share))
    return model


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                    sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model on at most ``sample_rows`` labelled rows, shared out evenly among the languages."""
    return fit_language_model(balanced_sample(labelled, text, language, sample_rows))


def identify_language(df: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",),
                      text: str = "text") -> DataFrame:
    """Predicted language of every row, from its whole text.

    Returns the ``keep`` columns, ``lang_pred``, ``score`` (calibrated
    probability) and ``rejected`` (score under the model's threshold). A null
    text or one without any letter gives ``und``, score 0 and rejected. Other
    columns are left out; repeated rows get repeated results.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def setup():
        model = shared.value
        names = np.array(model.languages, object)

        def predict(texts: pa.Array):
            found = model.probabilities(model.logits(*text_bytes(texts)))
            return names[found.argmax(axis=1)], found.max(axis=1)

        return predict

    # The letter test runs in the JVM and stops at the first letter.
    lettered = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("text_to_identify"),
                         F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    scored = map_texts(lettered, "text_to_identify", [*keep, "has_letter"], "best string, probability double", setup)
    return scored.select(*[F.col(f"`{c}`") for c in keep],
                         F.when(F.col("has_letter"), F.col("best")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(F.col("has_letter"), F.col("probability")).otherwise(0.0).alias("score"),
                         (~F.col("has_letter") | (F.col("probability") < model.reject_below)).alias("rejected"))

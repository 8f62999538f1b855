"""A toxicity classifier that does not learn to distrust the names of groups.

A logistic model over the words that tell labelled toxic texts from others. Each training
text also exists in a counterfactual form with paired identity terms swapped ("women" for
"men"); the fit penalises every change of score between the two forms, so that a neutral
mention of a group is not taken as a sign of toxicity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from shoplake.llm.batches import with_results
from shoplake.operators.joins import materialize

# Pairs of group names that may be swapped without changing how toxic a text is.
IDENTITY_PAIRS = (("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight"), ("black", "white"),
                  ("muslim", "christian"), ("muslims", "christians"), ("jewish", "catholic"), ("jews", "catholics"),
                  ("immigrants", "citizens"), ("foreigners", "locals"), ("disabled", "able"), ("old", "young"))
# Labelled texts that a model is fitted on; when there are more, those with the smallest key hash.
TRAINING_ROWS = 20_000
FEATURES = 512
STEM_LETTERS = (6, 8)

# ASCII marks and white space end a word; letters of any script stay.
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _words(text: bytes) -> set[str]:
    return set(text.lower().translate(_SPACED).decode().split())


def _features(words: set[str]) -> set[str]:
    """The distinct words of a text, and the beginnings of long ones, which inflected forms share."""
    return words.union([w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n])


def _swaps(words: set[str], pairs) -> list[dict[str, list[str]]]:
    """The features that a text loses and gains by each swap of a pair that changes it."""
    found, changes = _features(words), []
    for a, b in pairs:
        if (a in words) != (b in words):
            swapped = _features(words ^ {a, b})
            changes.append({"lost": sorted(found - swapped), "gained": sorted(swapped - found)})
    return changes


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxicity: ``bias`` plus the weight of each distinct word or word beginning that occurs."""

    weights: dict[str, float]
    bias: float

    def score(self, text: bytes) -> float:
        known = sorted(self.weights.keys() & _features(_words(text)))  # sorted, so that sums never differ
        return _sigmoid(self.bias + sum(map(self.weights.__getitem__, known)))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, x))))


def _fit(x: np.ndarray, y: np.ndarray, swaps: np.ndarray, ridge: float, steadiness: float) -> np.ndarray:
    """Newton steps for log loss + ridge + steadiness * (score change under each swap) ** 2.

    The last column of ``x`` is the constant; each row of ``swaps`` is the change of the
    features under a swap, times the root of the number of texts it occurs in.
    """
    w = np.zeros(x.shape[1])
    penalty = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-6)) + steadiness * swaps.T @ swaps
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty @ w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, identity_pairs=IDENTITY_PAIRS, max_rows: int = TRAINING_ROWS,
                 features: int = FEATURES, ridge: float = 1.0, steadiness: float = 10.0) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0/1) marks.

    At most ``max_rows`` labelled texts are used. Without any, or with one label only, the
    model gives every text the share of toxic labels (smoothed). NULL labels are ignored.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("_toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "_toxic").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    several = ArrayType(StringType())
    fields = [StructField("words", several), StructField("swaps", ArrayType(StructType([StructField("lost", several), StructField("gained", several)])))]

    def read(found: list[bytes]) -> list[pa.Array]:
        words, listed = [_words(t) for t in found], pa.list_(pa.string())
        return [pa.array([list(_features(w)) for w in words], listed),
                pa.array([_swaps(w, identity_pairs) for w in words], pa.list_(pa.struct([("lost", listed), ("gained", listed)])))]
    sample = materialize(with_results(texts, "text", fields, lambda: read).select("_toxic", "words", "swaps"), "toxicity-sample")
    rows, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("_toxic"), F.lit(0.0))).first()
    if not 0 < toxic < rows:
        return ToxicityModel({}, math.log((toxic + 0.5) / (rows - toxic + 0.5)))

    # Words whose share among toxic texts is surprising (chi-square), and all identity terms.
    terms = sorted({t for pair in identity_pairs for t in pair})
    uses = (sample.select("_toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("_toxic").alias("bad")))
    share = toxic / rows
    surprise = (F.col("bad") - F.col("n") * share) ** 2 / (F.col("n") * share * (1 - share))
    telling = [r.word for r in uses.where("n >= 3").orderBy(surprise.desc(), "word").limit(features).collect()]
    names = sorted({*telling, *terms})
    place = {word: i for i, word in enumerate(names)}
    known = sample.select("_toxic", F.array_intersect("words", F.lit(names)).alias("words")).toArrow()

    x = np.zeros((known.num_rows, len(names) + 1))
    x[:, -1] = 1
    for i, found in enumerate(known.column("words").to_pylist()):
        x[i, [place[w] for w in found]] = 1
    # Each change that a swap makes to a text's features, word beginnings included, and how often; every pair counts once more.
    changes = [(r.lost, r.gained, r.n) for r in sample.select(F.inline("swaps")).groupBy("lost", "gained").agg(F.count(F.lit(1)).alias("n")).collect()]
    changes = sorted(changes) + [(s["lost"], s["gained"], 1) for pair in identity_pairs for s in _swaps({pair[0]}, [pair])]
    swaps = np.zeros((len(changes), x.shape[1]))
    for row, (lost, gained, n) in zip(swaps, changes):
        row[[place[f] for f in lost if f in place]] = -math.sqrt(n)
        row[[place[f] for f in gained if f in place]] = math.sqrt(n)
    w = _fit(x, known.column("_toxic").to_numpy(), swaps, ridge, steadiness)
    return ToxicityModel({name: float(v) for name, v in zip(names, w) if v}, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 for each whole text; NULL and empty texts get the bias alone."""
    def make():
        return lambda texts: [pa.array([model.score(t) for t in texts], pa.float64())]
    return with_results(docs, column, [StructField("toxicity", DoubleType())], make)

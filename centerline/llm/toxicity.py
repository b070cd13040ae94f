"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A document's features are the character n-grams that occur in it. Each is
scaled by the log ratio of its (smoothed) document counts among toxic and
other labelled texts, and a logistic regression over the scaled features
gives the score. N-grams whose ratio could be chance are left out, so long
documents don't gather noise. The model is small: it is fitted on a bounded
sample of labelled documents and then scores every document in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, functions as F

from centerline.llm.texts import blocks, map_texts
from centerline.operators.ordering import stored

#: Bytes of an n-gram of lower-cased UTF-8 text.
ORDERS = (4, 5, 6)
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 20_000
#: N-grams that the model uses, at most.
FEATURES = 2_000
#: An n-gram counts if its shares among toxic and other texts differ by this many standard errors.
ERRORS = 6.0

#: Bytes of text whose n-grams are counted at once; each takes some 100 bytes of memory meanwhile.
COUNTED_BYTES = 1_000_000
#: Weight of the penalty on the classifier's weights.
RIDGE = 1e-4

_SIEVE_BITS = 20


def _sieve(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SIEVE_BITS)


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The text's n-grams of each order, packed into integers (the order in the top byte)."""
    raw = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.uint64)
    grams = raw
    for n in range(2, max(ORDERS) + 1):
        if len(raw) < n:
            return
        grams = (grams[:-1] << np.uint64(8)) | raw[n - 1:]
        if n in ORDERS:
            yield grams | np.uint64(n << 56)


@dataclass
class ToxicityModel:
    """Scaled weights of the n-grams that tell toxic texts from others."""

    grams: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._maybe = np.zeros(1 << _SIEVE_BITS, bool)
        self._maybe[_sieve(self.grams)] = True

    def present(self, text: str | None) -> np.ndarray:
        """Places in ``grams`` of those that the text holds."""
        found = [g[self._maybe[_sieve(g)]] for g in ngrams(text)]
        found = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        return np.flatnonzero(np.isin(self.grams, found, assume_unique=True)) if len(found) else found.astype(int)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weights[self.present(text)].sum()))))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(gram, toxic, other): in how many texts of ``labelled`` (text, toxic) each n-gram occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", COUNTED_BYTES):
                toxic = block.column("toxic").to_numpy()
                each = [np.unique(np.concatenate([np.zeros(0, np.uint64), *ngrams(t)]))
                        for t in block.column("text").to_pylist()]
                grams, place = np.unique(np.concatenate(each), return_inverse=True)
                label = np.repeat(toxic, [len(e) for e in each])
                total = np.bincount(place, minlength=len(grams))
                bad = np.bincount(place, label, len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(bad), pa.array(total - bad)],
                                                 ["gram", "toxic", "other"])

    return (labelled.select("text", "toxic").mapInArrow(run, "gram bigint, toxic bigint, other bigint")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic 0 or 1) over ``docs`` (doc_id, text).

    Learns from the ``sample`` labelled ids with the smallest hashes. Ids
    without a label, or with two different ones, teach nothing.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", F.col("toxic").cast("double")))
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    totals = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, other = float(totals[0] or 0), float(totals[1] - (totals[0] or 0))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    share = (F.col("toxic") + F.col("other")) / (toxic + other)
    error = F.sqrt(share * (1 - share) * (1 / max(toxic, 1) + 1 / max(other, 1))) + 1e-9
    apart = F.abs(F.col("toxic") / max(toxic, 1) - F.col("other") / max(other, 1))
    telling = (gram_counts(labelled).select("gram", ratio.alias("ratio"), (apart / error).alias("errors"))
               .where(F.col("errors") >= ERRORS).orderBy(F.desc("errors"), "gram").limit(FEATURES).collect())
    grams = np.array([r.gram for r in telling], np.int64).view(np.uint64)
    order = np.argsort(grams)
    grams, ratios = grams[order], np.array([r.ratio for r in telling], float)[order]
    model = ToxicityModel(grams, ratios, 0.0)

    if not len(grams) or not toxic or not other:
        return ToxicityModel(grams, np.zeros(len(grams)), float(np.log((toxic + 1) / (other + 1))))

    @F.udf(VectorUDT())
    def features(text):
        there = model.present(text)
        return SparseVector(len(ratios), there, ratios[there])

    vectors = labelled.select("toxic", features("text").alias("features"))
    fitted = LogisticRegression(labelCol="toxic", regParam=RIDGE, standardization=False).fit(vectors)
    return ToxicityModel(grams, fitted.coefficients.toArray() * ratios, fitted.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity",
                   keep_text: bool = False) -> DataFrame:
    """``docs`` with the score (0 to 1) as column ``name`` in place of, or beside, the text.

    Every row gets a score, from its whole text; null and empty texts have no
    n-grams and get the model's score for that. An earlier column of that
    name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda texts: {name: [shared.value.score(t) for t in texts]}

    return map_texts(docs.drop(name), make, f"{name} double", keep_text=keep_text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    name = "_score_of_text"
    return score_toxicity(docs, model, name, keep_text=True).where(F.col(name) < threshold).select(*docs.columns)

"""Text quality by compression: which of two dictionaries shortens a text more?

Two zstandard dictionaries are trained on labelled texts, one on good and one on bad ones. A
text is cut into blocks, each compressed with either dictionary. The difference of the two total
sizes, divided by their sum, becomes a score through a logistic curve fitted on labelled texts
that went into neither dictionary. Repetitive junk shrinks to almost nothing with either, so the
curve also sees how far the text shrinks at all.

Null and empty texts have no difference between the sizes and get one fixed score. Null labels
take no part in the fit; without enough texts of both kinds every score is 0.5. Repeated rows
give repeated rows, and other columns pass through unless named like the new ones.
"""

from __future__ import annotations

import functools
import math
import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Long texts compress by their own repetitions; short blocks keep the dictionaries in play.
BLOCK_BYTES = 512
LEVEL = 3


class QualityModel(NamedTuple):
    """Dictionaries, and the curve's weights for difference, shrinkage and constant."""

    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)


class Scorer:
    def __init__(self, model: QualityModel) -> None:
        self._weights = model.weights
        self._compressors = [_compressor(content) for content in (model.good, model.bad) if content]

    def features(self, text: str | None) -> tuple[float, float, float]:
        """The normalised size difference (above 0: the good dictionary does better), the log of
        the compressed share of the text, and 1."""
        data = (text or "").encode()
        if not data or not self._compressors:
            return 0.0, 0.0, 1.0
        blocks = _blocks(data)
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self._compressors)
        return (bad - good) / (bad + good), math.log((bad + good) / (2 * len(data))), 1.0

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher for texts that are likelier good."""
        z = sum(w * x for w, x in zip(self._weights, self.features(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _blocks(data: bytes) -> list[bytes]:
    return [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    dictionary = zstd.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return zstd.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)


def _dictionary(texts: list[str], size: int) -> bytes:
    blocks = [block for t in texts if t for block in _blocks(t.encode())]
    try:
        return zstd.train_dictionary(size, blocks).as_bytes()
    except zstd.ZstdError:  # too little text to train on: its different blocks themselves serve
        return b"".join(dict.fromkeys(blocks))


def fit(good: list[str], bad: list[str], good_share: float = 0.5, dictionary_bytes: int = 1 << 17) -> QualityModel:
    """Train both dictionaries on the whole of every other text and fit the curve on the rest.

    ``good_share`` is the share of good texts where the scores will be used; it corrects for
    samples that hold good and bad texts in other proportions.
    """
    if min(len(good), len(bad)) < 2:
        return QualityModel()
    dictionaries = [_dictionary(texts[::2], dictionary_bytes) for texts in (good, bad)]
    scorer = Scorer(QualityModel(*dictionaries))
    x = np.array([scorer.features(t) for t in good[1::2] + bad[1::2]])
    y = np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])])
    difference, shrinkage, constant = _logistic(x, y)
    share = min(max(good_share, 1e-3), 1 - 1e-3)
    constant += math.log(share / (1 - share)) - math.log(y.sum() / (len(y) - y.sum()))
    return QualityModel(*dictionaries, (difference, shrinkage, constant))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> list[float]:
    """Weights of a logistic regression by Newton's method, lightly held back."""
    scale = x.std(axis=0)
    scale[scale == 0] = 1
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, x.T @ (p - y) / len(y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return (w / scale).tolist()


def sample_texts(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", most_texts: int = 2000, text: str = "text"
) -> tuple[list[str], list[str], float]:
    """Good and bad texts of ``docs`` by the 0/1 ``label`` in ``labels``, and the share of good ones.

    The driver sees ``most_texts`` texts of each label at most, chosen by a hash of ``key``; the
    share is counted over all labelled rows. Only the chosen texts leave their scan.
    """
    filled = docs.where(F.length(text) > 0)
    usable = filled.select(key).join(labels.where(F.col("label").isin(0, 1)), key).select(key, F.col("label").cast("int").alias("label"))
    counts = {r[0]: r[1] for r in usable.groupBy("label").count().collect()}
    order = F.xxhash64(key)
    chosen = [usable.where(F.col("label") == k).orderBy(order, key).limit(most_texts) for k in (1, 0)]
    texts = filled.select(key, text).join(F.broadcast(chosen[0].union(chosen[1])), key).orderBy(order, key)
    rows = texts.select("label", text).collect()
    good, bad = ([r[1] for r in rows if r[0] == k] for k in (1, 0))
    return good, bad, counts.get(1, 0) / max(1, sum(counts.values()))


@functools.lru_cache(maxsize=2)
def _scorer(model: bytes) -> Scorer:
    return Scorer(QualityModel(*pickle.loads(model)))


def score(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the score of every whole text."""
    shipped = docs.sparkSession.sparkContext.broadcast(pickle.dumps(tuple(model)))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        scorer = _scorer(shipped.value)
        return pa.array([scorer.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(into, scores(F.col(text)))

"""Text quality from compression: text that a dictionary of bad text compresses better is bad.

Two zstandard dictionaries are filled with slices of good and of bad labelled
text. A document is compressed piece by piece with either; the differences of
the compressed sizes, and how small the pieces get, become a probability by
logistic regression on other labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled rows that a fit reads at most: half may fill the dictionaries, half set the probabilities.
SAMPLE_ROWS = 12_000
#: Texts that a dictionary takes at most, chosen by a hash of their id.
DICTIONARY_ROWS = 1000
#: Each text gives a slice of this many characters at most, and less where there are texts enough.
SLICE_CHARS = 2000
DICTIONARY_BYTES = 400_000
PIECE_BYTES = 300
LEVEL = 3


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _dictionary(slices: list[str]) -> bytes:
    """Equal shares of the dictionary for all slices, so that each has its part."""
    width = DICTIONARY_BYTES // len(slices) - 1
    return b"\n".join(text.encode("utf-8", "replace")[:width] for text in slices)


def size_features(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> list[float]:
    """Normalised differences of compressed sizes over the pieces of a text; an empty text counts as one space."""
    data = (text or " ").encode("utf-8", "replace")
    width = -(-len(data) // max(1, round(len(data) / PIECE_BYTES)))
    pieces = [data[i : i + width] for i in range(0, len(data), width)]
    by_good = np.array([len(good.compress(p)) for p in pieces], float)
    by_bad = np.array([len(bad.compress(p)) for p in pieces], float)
    raw = np.array([len(p) for p in pieces], float)
    differences = np.sort((by_bad - by_good) / (by_bad + by_good))
    quarter = len(pieces) // 4
    return [
        float((by_bad - by_good).sum() / (by_bad + by_good).sum()),
        float(differences[0]),
        float(differences[quarter]),
        float(np.sort(by_good / raw)[quarter]),
        float((differences < 0).mean()),
        min(1.0, 20 / len(data)),
    ]


@dataclass
class QualityModel:
    """Dictionaries and the regression over their size features; without dictionaries, ``prior`` for every text."""

    good: bytes = b""
    bad: bytes = b""
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    prior: float = 1.0

    def _terms(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.ones(len(x)), x, x**2, x[:, :1] * x[:, 1:]])

    def fit(self, features: np.ndarray, labels: np.ndarray, penalty: float = 0.1, steps: int = 1000) -> QualityModel:
        """Regularised logistic regression. The fixed bound on the curvature keeps every step from overshooting."""
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-6
        terms = self._terms(features)
        bound = np.linalg.inv(terms.T @ terms / 4 + penalty * np.eye(terms.shape[1]))
        self.weights = np.zeros(terms.shape[1])
        for _ in range(steps):
            self.weights += bound @ (terms.T @ (labels - _logistic(terms @ self.weights)) - penalty * self.weights)
        return self

    def predict(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self._terms(features) @ self.weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features_udf(good: bytes, bad: bytes):
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pair = _compressor(good), _compressor(bad)
        for texts in batches:
            yield pd.Series([size_features(t, *pair) for t in texts])

    return features


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    dictionary_rows: int = DICTIONARY_ROWS,
) -> QualityModel:
    """Fit a model on labelled documents: ``labels`` has the document id and ``quality`` (1 good, 0 bad).

    At most ``sample_rows`` labelled ids are used, chosen by a hash, and of
    these at most ``dictionary_rows`` in each dictionary. Rows without a label
    are ignored; of several labels the lowest counts, and of several texts with
    one id the first in order.
    With labels of one kind only, each text scores that kind; without labels, 1.
    """
    key = F.xxhash64(id_col)
    sample = (
        labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(key, id_col)
        .limit(sample_rows)
    )
    labelled = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(sample), id_col)
    texts = labelled.groupBy(id_col, "quality").agg(F.min("text").alias("text"))  # one for each id, however often it occurs
    for_dictionary = F.pmod(F.shiftright(key, 8), F.lit(2)) == 0
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - SLICE_CHARS) / 2)).cast("int")
    by_hash = Window.partitionBy("quality").orderBy(key, id_col)
    slices = (
        texts.where(for_dictionary & (F.length("text") > 0))
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= dictionary_rows)
        .select("place", "quality", F.substring("text", middle, F.lit(SLICE_CHARS)).alias("text"))
        .toPandas()
        .sort_values(["quality", "place"])
    )
    known = set(slices.quality)
    if len(known) < 2:
        return QualityModel(prior=float(known.pop()) if known else 1.0)
    good, bad = (_dictionary(slices.text[slices.quality == kind].tolist()) for kind in (1, 0))
    found = texts.where(~for_dictionary).select("quality", _features_udf(good, bad)("text").alias("x")).toPandas()
    if found.quality.nunique() < 2:
        return QualityModel(prior=float(slices.quality.mean()))
    return QualityModel(good, bad).fit(np.array(found.x.tolist()), found.quality.to_numpy(float))


def quality_score(model: QualityModel, text_col: str = "text") -> Column:
    """Probability from 0 to 1 that a text is good; null counts as empty."""
    if model.weights is None:
        return F.lit(model.prior)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pair = _compressor(model.good), _compressor(model.bad)
        for texts in batches:
            yield pd.Series(model.predict(np.array([size_features(t, *pair) for t in texts]).reshape(len(texts), 6)))

    return score(F.col(text_col))

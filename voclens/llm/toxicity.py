"""Toxicity scores from a factorization machine over hashed terms.

Additive word weights cannot tell an insult from an insult aimed at a group:
either word alone is harmless, and only the pair counts. A factorization
machine gives each term a weight and a short vector, and adds the inner
product of the vectors for every pair of terms that a text contains. The sum
over all pairs costs no more than one pass over the terms.

The terms of a text are its words and, for longer words, their first four
bytes, because many languages build a word's forms with endings.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.llm.sampling import sample_about
from voclens.llm.text_arrays import as_bytes, lay_out, mix, slices, word_hashes
from voclens.sources.tables import table_path

BUCKETS = 1 << 18
#: Labelled rows that a model is fitted on, about.
SAMPLE_ROWS = 16000

_SEPARATOR = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def term_sets(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, one text after the other, and how many each has."""
    data = [as_bytes(t.lower()) if isinstance(t, str) else b"" for t in texts]
    terms, sizes = [np.zeros(0, np.int64)], np.zeros(len(data), dtype=np.int64)
    for a, b in slices(data):
        flat, starts = lay_out(data[a:b])
        hashes, first, end = word_hashes(flat, _SEPARATOR)
        at = first[end - first > 4]
        stems = sum(flat[at + k].astype(np.uint64) << np.uint64(8 * k) for k in range(4))
        hashes, at = np.concatenate((hashes, mix(stems, seed=1))), np.concatenate((first, at))
        of = np.searchsorted(starts, at, side="right") - 1
        found = np.unique(of * BUCKETS + (hashes >> np.uint64(46)).astype(np.int64))
        sizes[a:b] = np.bincount(found // BUCKETS, minlength=b - a)
        terms.append(found % BUCKETS)
    return np.concatenate(terms), sizes


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` by text; zero for a text without terms."""
    out = np.zeros((len(sizes), *values.shape[1:]), dtype=np.float64)
    some = sizes > 0
    if some.any():
        starts = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
        out[some] = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: one for each bucket; ``factors``: a short vector for each."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list) -> np.ndarray:
        """The chance that each text is toxic; a text without words has the chance that no term speaks for or against."""
        out = np.zeros(len(texts))
        for at in range(0, len(texts), 512):
            part = texts[at : at + 512]
            terms, sizes = term_sets(part)
            out[at : at + len(part)] = _logits(self.bias, self.weights[terms], self.factors[terms], sizes)[0]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _logits(bias: float, weights: np.ndarray, factors: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms count as one over the square root of their number, so that long texts do not score higher by length."""
    together = _sums(factors, sizes)
    alone = _sums((factors**2).sum(axis=1), sizes)
    unit = 1 / np.sqrt(np.maximum(sizes, 1))
    return bias + unit * _sums(weights, sizes) + 0.5 * unit**2 * ((together**2).sum(axis=1) - alone), together


def fit_toxicity_model(
    labelled: pd.DataFrame, rank: int = 4, epochs: int = 6, rate: float = 1.0, batch: int = 64, least_share: float = 0.002, decay: float = 1e-4, spread: float = 0.01, seed: int = 3
) -> ToxicityModel:
    """Train on rows with columns ``terms`` (hashed terms of a text) and ``toxic`` (0 or 1).

    Terms in less than ``least_share`` of the rows, or in fewer than three rows, stay without weight. Both labels count
    equally in sum. Without rows of both labels every text scores the same.
    """
    rng = np.random.default_rng(seed)
    weights, factors = np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, rank), np.float32)
    truth = labelled["toxic"].to_numpy(dtype=np.float64)
    if not 0 < truth.sum() < len(truth):
        return ToxicityModel(-4.0 if not truth.sum() else 4.0, weights, factors)
    seen = np.bincount(np.concatenate([np.asarray(t, np.int64) for t in labelled["terms"]]), minlength=BUCKETS)
    known = np.flatnonzero(seen >= max(3, least_share * len(truth)))
    place = np.full(BUCKETS, -1)
    place[known] = np.arange(len(known))
    rows = [p[p >= 0] for p in (place[np.asarray(t, np.int64)] for t in labelled["terms"])]
    w, v = np.zeros(len(known)), rng.normal(0, spread, (len(known), rank))
    speed_w, speed_v = np.full(len(known), 1e-6), np.full((len(known), rank), 1e-6)
    bias, share = 0.0, truth.mean()
    importance = np.where(truth == 1, 0.5 / share, 0.5 / (1 - share))
    order = rng.permutation(len(rows))
    kept_back, order = order[: len(rows) // 5], order[len(rows) // 5 :]
    for _ in range(epochs):
        rng.shuffle(order)
        for at in range(0, len(order), batch):
            ids = order[at : at + batch]
            sizes = np.array([len(rows[i]) for i in ids])
            terms = np.concatenate([rows[i] for i in ids])
            if not len(terms):
                continue
            logit, together = _logits(bias, w[terms], v[terms], sizes)
            error = importance[ids] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - truth[ids]) / len(ids)
            used, of = np.unique(terms, return_inverse=True)
            unit = 1 / np.sqrt(np.maximum(sizes, 1))
            slope_w = np.bincount(of, np.repeat(error * unit, sizes)) + decay * w[used]
            pull = np.repeat(error * unit**2, sizes)[:, None] * (np.repeat(together, sizes, axis=0) - v[terms])
            slope_v = np.stack([np.bincount(of, pull[:, d]) for d in range(rank)], axis=1) + decay * v[used]
            speed_w[used] += slope_w**2
            speed_v[used] += slope_v**2
            w[used] -= rate * slope_w / np.sqrt(speed_w[used])
            v[used] -= 0.3 * rate * slope_v / np.sqrt(speed_v[used])
            bias -= error.sum()
    weights[known], factors[known] = w, v
    if 0 < truth[kept_back].sum() < len(kept_back):
        bias -= _best_cut(bias, w, v, [rows[i] for i in kept_back], truth[kept_back] == 1)
    return ToxicityModel(bias, weights, factors)


def _best_cut(bias: float, w: np.ndarray, v: np.ndarray, rows: list[np.ndarray], toxic: np.ndarray) -> float:
    """The logit that separates the labels best in rows not trained on, each label counting the same."""
    logit = _logits(bias, w[np.concatenate(rows)], v[np.concatenate(rows)], np.array([len(r) for r in rows]))[0]
    order = np.argsort(logit)
    logit, toxic = logit[order], toxic[order]
    right = np.cumsum(~toxic)[:-1] / (~toxic).sum() + 1 - np.cumsum(toxic)[:-1] / toxic.sum()
    best = np.flatnonzero(right >= right.max() - 1e-9)
    return float(logit[best].mean() + logit[best + 1].mean()) / 2


def train_toxicity_model(labelled: DataFrame, key: str, text: str = "text", toxic: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on about ``sample_rows`` labelled rows; only hashed terms reach the driver, no texts."""

    @F.pandas_udf("array<int>")
    def terms(texts: pd.Series) -> pd.Series:
        found, sizes = term_sets(list(texts))
        return pd.Series(np.split(found.astype(np.int32), np.cumsum(sizes)[:-1]) if len(sizes) else [], index=texts.index)

    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    sample = sample_about(known.where("toxic in (0, 1)"), "key", sample_rows)
    rows = sample.select("key", "toxic", terms("text").alias("terms")).toPandas()
    return fit_toxicity_model(rows.sort_values("key", ignore_index=True))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; a column of that name is replaced. Null and empty texts are scored as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)), index=texts.index)

    return docs.withColumn("toxicity", score(F.col(text)))


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels are learned from four fifths of the documents, by a checksum of their id."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    # Sampled before the join, so that only the sample's texts are looked up.
    known = labels.where(~held_out & F.col("toxic").isNotNull())
    model = train_toxicity_model(sample_about(known, "doc_id", SAMPLE_ROWS).join(docs, "doc_id"), "doc_id")
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))

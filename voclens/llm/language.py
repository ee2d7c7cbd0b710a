"""Language identification with averaged subword embeddings.

Every byte trigram and 4-gram of a text picks a row of an embedding table by
its hash. The mean of those rows goes through a linear softmax. Table and
softmax are trained together by stochastic gradient descent. The softmax is
linear in the mean, so a trained model folds both into one table of per-class
weights, and labelling a text only adds up looked-up rows.

The confidence is calibrated on a part of the sample that training leaves out:
a temperature makes probabilities match accuracy there, and the rejection
threshold lies below the confidence of nearly all texts that were labelled
correctly.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.llm.sampling import sample_about
from voclens.llm.text_arrays import as_bytes, lay_out, slices
from voclens.sources.tables import table_path

UNKNOWN = "und"
BUCKETS = 1 << 15
#: Part of the correctly labelled texts that may be rejected.
MAY_REJECT = 0.01

# Everything in ASCII but letters becomes a space; other bytes belong to letters.
_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _prepared(text: object) -> bytes:
    return as_bytes(text.lower()).translate(_LETTERS_ONLY) if isinstance(text, str) else b""


def _subwords(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram and of the 4-gram that start at each byte, the last three bytes aside."""
    x = flat.astype(np.uint32)
    three = x[:-3] | x[1:-2] << np.uint32(8) | x[2:-1] << np.uint32(16)
    four = three | x[3:] << np.uint32(24)
    shift = np.uint32(18)
    return (three * np.uint32(2654435761)) >> shift, ((four * np.uint32(2246822519)) >> shift) + np.uint32(BUCKETS // 2)


def subword_counts(text: object) -> tuple[np.ndarray, np.ndarray]:
    """The buckets a text uses and how often; never more than ``BUCKETS`` of them, however long the text is."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    data = _prepared(text) + b"   "
    for at in range(0, len(data) - 3, 1 << 20):
        part = np.frombuffer(b" " * (at == 0) + data[at : at + (1 << 20) + 3], dtype=np.uint8)
        for found in _subwords(part):
            total += np.bincount(found, minlength=BUCKETS)
    used = np.flatnonzero(total)
    return used.astype(np.int32), total[used].astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each bucket and a column for each of ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, texts: list) -> np.ndarray:
        """A calibrated probability for each text and language."""
        data = [_prepared(t) for t in texts]
        logits = np.zeros((len(data), len(self.languages)), dtype=np.float64)
        for a, b in slices(data):
            flat, starts = lay_out([b" " + t + b"   " for t in data[a:b]])
            score = np.zeros((len(flat), len(self.languages)), dtype=np.float32)
            for found in _subwords(flat):
                score[:-3] += self.weights[found]
            sums = np.add.reduceat(score, starts[:-1], axis=0, dtype=np.float64)
            logits[a:b] = sums / (2 * np.diff(starts))[:, None]
        return _softmax((logits + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled: pd.DataFrame, dimensions: int = 8, epochs: int = 6, rate: float = 0.5, batch: int = 64, seed: int = 5
) -> LanguageModel:
    """Train on rows with columns ``lang``, ``buckets`` and ``counts``.

    With no rows the model knows no language and labels every text ``und``.
    """
    languages = tuple(sorted(labelled["lang"].unique()))
    k = len(languages)
    if not k:
        return LanguageModel((UNKNOWN,), np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    target = labelled["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    rows = [(np.asarray(i), np.asarray(c, np.float32) / max(1.0, float(np.sum(c)))) for i, c in zip(labelled["buckets"], labelled["counts"], strict=True)]
    order = rng.permutation(len(rows))
    kept_back = order[: len(rows) // 5]
    order = order[len(rows) // 5 :]
    table = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    out = rng.normal(0, 0.1, (dimensions, k)).astype(np.float32)
    bias = np.zeros(k, dtype=np.float32)

    def means(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        index = np.concatenate([rows[i][0] for i in ids])
        share = np.concatenate([rows[i][1] for i in ids])
        sizes = np.array([len(rows[i][0]) for i in ids])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        return index, share, sizes, np.add.reduceat(table[index] * share[:, None], starts, axis=0)

    speed = np.full(BUCKETS, 1e-8, dtype=np.float32)
    for _ in range(epochs):
        rng.shuffle(order)
        for at in range(0, len(order), batch):
            ids = order[at : at + batch]
            index, share, sizes, hidden = means(ids)
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(ids)), target[ids]] -= 1
            error /= len(ids)
            back = np.repeat(error @ out.T, sizes, axis=0) * share[:, None]
            gradient = np.stack([np.bincount(index, back[:, d], BUCKETS) for d in range(dimensions)], axis=1)
            out -= rate * hidden.T @ error
            bias -= rate * 0.1 * error.sum(axis=0)
            speed += (gradient**2).mean(axis=1)
            table -= (rate * 0.2 * gradient / np.sqrt(speed)[:, None]).astype(np.float32)
    temperature, threshold = 1.0, 0.0
    if len(kept_back):
        logits, truth = means(kept_back)[3] @ out + bias, target[kept_back]
        loss = {t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.25, 8, 21)}
        temperature = float(min(loss, key=loss.get))
        chance = _softmax(logits / temperature)
        right = np.sort(chance.max(axis=1)[chance.argmax(axis=1) == truth])
        # A label that is likelier than all others together stands.
        threshold = float(min(0.5, right[int(MAY_REJECT * len(right))])) if len(right) else 0.0
    return LanguageModel(languages, (table @ out).astype(np.float32), bias, temperature, threshold)


def train_language_model(labelled: DataFrame, key: str, text: str = "text", lang: str = "lang", sample_rows: int = 2000) -> LanguageModel:
    """Fit a model on about ``sample_rows`` rows with a language. One task does it, on their bucket counts; the driver gets the model alone."""

    @F.pandas_udf("buckets array<int>, counts array<float>")
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([subword_counts(t) for t in texts], columns=["buckets", "counts"])

    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = known.where("lang is not null and text is not null")
    sample = sample_about(known, "key", sample_rows).select("key", "lang", counts("text").alias("found"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [*batches] or [pd.DataFrame(columns=["key", "lang", "buckets", "counts"])]
        model = fit_language_model(pd.concat(parts).sort_values("key", ignore_index=True))
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    rows = sample.select("key", "lang", "found.buckets", "found.counts")
    return pickle.loads(rows.repartition(1).mapInPandas(fit, "model binary").first()["model"])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to every row; columns of those names are replaced.

    A text that is null or has no letter gets ``und`` with score 0 and is
    rejected. Other texts get the likeliest language and its calibrated
    probability, and are rejected if that lies below the model's threshold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        chance = shared.value.probabilities(list(texts))
        names = np.array(shared.value.languages, dtype=object)
        return pd.DataFrame({"lang": names[chance.argmax(axis=1)], "score": chance.max(axis=1)})

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("lang_pred", predict(F.col(text)))
    return found.withColumns(
        {
            "lang_score": F.when(has_letter, F.col("lang_pred.score")).otherwise(F.lit(0.0)),
            "lang_pred": F.when(has_letter, F.col("lang_pred.lang")).otherwise(F.lit(UNKNOWN)),
        }
    ).withColumn("lang_rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("lang_score") < model.threshold))


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; two thirds of the documents, by a checksum of their id, are for learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = train_language_model(docs.where(~held_out), "doc_id")
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")

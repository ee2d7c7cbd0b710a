"""Draws the documents that look most like a target text collection.

Documents and targets are described by how often their runs of one to three
words fall into hashed buckets. A bucket that is more common in the targets
than in the documents adds to a document's weight. Random noise on the weights
turns the highest scores into a weighted draw without replacement.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.llm.ordering import with_rank
from voclens.llm.staging import staged
from voclens.llm.text_arrays import as_bytes, lay_out, slices
from voclens.sources.tables import table_path

BUCKETS = 10_000
LONGEST_RUN = 3
#: Once so few keys are left, the search for the cutoff sorts them instead of halving on.
SORT_AT_ONCE = 10_000
#: Words up to this length are hashed together, byte by byte; the few longer ones singly.
SHORT = 64

# Bytes that stand between words once A-Z is lower case: everything below 128 but digits and letters.
_SEPARATOR = np.array([not (b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z") for b in range(256)])
_CRC = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)


def _zeros(n: int) -> np.ndarray:
    """For 0 to ``n`` bytes: what appending so many zero bytes makes of each byte of a checksum (CRC-32 is linear in them)."""
    steps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(n):
        steps.append((steps[-1] >> np.uint32(8)) ^ _CRC[steps[-1] & np.uint32(255)])
    return np.stack(steps)


_APPENDED = _zeros(SHORT)


def _joined(crc: np.ndarray, other: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksum of two strings, from those of the first and the second and the size of the second."""
    left = size
    while True:
        n = np.minimum(left, SHORT)
        crc = _APPENDED[n, 0, crc & 255] ^ _APPENDED[n, 1, (crc >> 8) & 255] ^ _APPENDED[n, 2, (crc >> 16) & 255] ^ _APPENDED[n, 3, crc >> 24]
        left = left - n
        if not left.any():
            return crc ^ other


def _word_checksums(flat: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    crc = np.full(len(first), 0xFFFFFFFF, dtype=np.uint32)
    todo = np.flatnonzero(size <= SHORT)
    for k in range(SHORT):
        todo = todo[size[todo] > k]
        if not len(todo):
            break
        crc[todo] = _CRC[(crc[todo] ^ flat[first[todo] + k]) & 255] ^ (crc[todo] >> np.uint32(8))
    crc ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(size > SHORT).tolist():
        crc[i] = zlib.crc32(flat[first[i] : first[i] + size[i]].tobytes())
    return crc


def run_buckets(texts: list[bytes], buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; text and bucket of every run of 1 to ``longest`` words (CRC-32 of the words with single spaces between)."""
    flat, starts = lay_out([t.lower() for t in texts])
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _SEPARATOR[flat], [True])).astype(np.int8)))
    first, size = edge[0::2], edge[1::2] - edge[0::2]
    text = np.searchsorted(starts, first, "right") - 1
    word = _word_checksums(flat, first, size)
    spaced = _joined(np.full(len(word), zlib.crc32(b" "), dtype=np.uint32), word, size)
    run, texts_of, found = word, [text], [word % buckets]
    for n in range(1, longest):
        run = _joined(run[:-1], spaced[n:], size[n:] + 1)
        inside = text[n:] == text[: len(text) - n]
        texts_of.append(text[n:][inside])
        found.append(run[inside] % buckets)
    return np.bincount(text, minlength=len(texts)), np.concatenate(texts_of), np.concatenate(found)


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket. Every task sends one number for each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            texts = [as_bytes(t) for t in batch["text"]]
            for a, b in slices(texts):
                total += np.bincount(run_buckets(texts[a:b], buckets)[2], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    found = docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    all_source, all_target, n = int(source.sum()), int(target.sum()), len(source)
    ratios = [float((t + 1) * (all_source + n)) / float((s + 1) * (all_target + n)) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` (runs of words) and ``weight``, the sum of their gains. A null text has none."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(values: pd.Series) -> pd.DataFrame:
        texts, parts = [as_bytes(t) for t in values], [np.zeros((0, 3), dtype=np.int64)]
        for a, b in slices(texts):
            words, of, bucket = run_buckets(texts[a:b], len(gains))
            # Sums of whole numbers, exact in doubles up to 2**53.
            weight = np.bincount(of, weights=gains[bucket], minlength=b - a)
            parts.append(np.stack((words, np.bincount(of, minlength=b - a), weight.astype(np.int64)), axis=1))
        return pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    return docs.withColumn("_found", weigh(F.col(text))).select("*", "_found.*").drop("_found")


def noisy_score(doc_id: str, weight: str, seed: int) -> F.Column:
    """``weight`` plus noise drawn from the document's id, such that the highest scores are a weighted draw without replacement."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(2**32))
    return F.col(weight) + F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))


def _key_columns(keys: DataFrame) -> F.Column:
    return F.struct(*[F.col(c) for c in keys.columns])


def cutoff_key(keys: DataFrame, wanted: int, sort_at_once: int = SORT_AT_ONCE) -> tuple:
    """The ``wanted``-th smallest row of ``keys`` (columns of whole numbers, no row twice).

    Every partition names the median of its remaining keys. Half of the keys lie
    in partitions whose medians are at most the median of those, weighted by
    what remains in each, so counting the keys up to it discards at least a
    quarter. The driver sees one row for each partition in every step.
    """
    names, key = keys.columns, _key_columns(keys)
    schema = "remaining long, " + ", ".join(f"{c} long" for c in names)

    def median(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch.to_numpy(dtype=np.int64) for batch in batches]
        rows = np.concatenate(parts) if parts else np.zeros((0, len(names)), dtype=np.int64)
        if len(rows):
            middle = np.lexsort(rows.T[::-1])[(len(rows) - 1) // 2]
            yield pd.DataFrame([[len(rows), *rows[middle]]], columns=["remaining", *names])

    def literal(row: tuple) -> F.Column:
        return F.struct(*[F.lit(int(v)).cast("long").alias(c) for c, v in zip(names, row, strict=True)])

    left = keys
    low = high = None
    while True:
        medians = sorted((tuple(r)[1:], r["remaining"]) for r in left.mapInPandas(median, schema).collect())
        remaining = sum(n for _, n in medians)
        if not 1 <= wanted <= remaining:
            raise ValueError("there are fewer keys than wanted")
        if remaining <= sort_at_once:
            return sorted(tuple(r) for r in left.collect())[wanted - 1]
        passed = 0
        for pivot, n in medians:
            passed += n
            if 2 * passed >= remaining:
                break
        up_to = left.where(key <= literal(pivot)).count()
        if up_to == wanted:
            return pivot
        if up_to > wanted:
            high = pivot
        else:
            low, wanted = pivot, wanted - up_to
        left = keys
        if low is not None:
            left = left.where(key > literal(low))
        if high is not None:
            left = left.where(key <= literal(high))


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 42, doc_id: str = "doc_id", text: str = "text", sort_at_once: int = SORT_AT_ONCE
) -> DataFrame:
    """Score every document by likeness to ``target`` (column ``text``) and draw ``percent`` in a hundred of those with enough words.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which
    counts the drawn documents from the highest score on (equal scores: smaller
    id first) and is null for all others. Repeated rows are drawn one by one.
    Documents without an id have no score and are never drawn.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = importance_weights(docs, gains).drop("text").withColumn("score", noisy_score("doc_id", "weight", seed))
    scored = staged(weighed.withColumn("_row", F.monotonically_increasing_id()))
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    keys = scored.where(able).select((-F.col("score")).alias("_below"), "doc_id", "_row")
    wanted = percent * keys.count() // 100
    if not wanted:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    last = F.struct(*[F.lit(int(v)).cast("long") for v in cutoff_key(keys, wanted, sort_at_once)])
    drawn = able & (F.struct(-F.col("score"), F.col("doc_id"), F.col("_row")) <= last)
    winners = with_rank(scored.where(drawn), "rank", F.desc("score"), F.asc("doc_id"), F.asc("_row"))
    others = scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return winners.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five in a hundred documents, drawn for their likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return draw_like_target(docs, target, percent=5)

"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are sets of word shingles. Equal sets fall together first, so a text
with thousands of copies counts once from there on. MinHash signatures, cut in
bands, then name the candidates: sets with an equal band. Candidates are
compared signature batch by signature batch. After each batch, a pair whose
similarity can hardly reach the limit any more, given the matches so far, is
dropped. What survives is confirmed on the full sets.

A bucket of equal bands can hold thousands of near copies. Comparing all of
them pairwise is needless, since what counts is which documents hang together.
Every bucket is first compared with its hub only: the member with most company
in all its buckets, usually the text that the others were copied from. Members
that this leaves unconnected are compared with a second hub. What is then still
unconnected is compared with all others that it can be similar to, given what
both have in common with the hub. So no link between two groups is lost.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.llm.components import connected_components
from voclens.llm.staging import staged
from voclens.llm.text_arrays import as_bytes, lay_out, mix, slices, word_hashes
from voclens.sources.tables import table_path

BANDS, BAND_HASHES = 24, 4
HASHES = BANDS * BAND_HASHES
#: Signature entries compared before the next decision.
STEP = 16

_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, text after text; and how many each text has.

    A text of fewer than ``words`` words is one shingle, one without words has none.
    """
    flat, starts = lay_out([t.translate(_LOWER) for t in texts])
    hashes, first, _ = word_hashes(flat, _WHITE)
    of = np.searchsorted(starts, first, side="right") - 1
    count = np.bincount(of, minlength=len(texts))
    begin = np.concatenate(([0], np.cumsum(count)[:-1]))
    # A shingle starts at each word but the last ones; a short text has one, of all its words.
    size = np.minimum(count, words)[of]
    keep = np.arange(len(of)) - begin[of] <= count[of] - size
    at, size, of = np.flatnonzero(keep), size[keep], of[keep]
    shingle = mix(size.astype(np.uint64))
    for k in range(words):
        more = size > k
        shingle[more] = mix(shingle[more] * np.uint64(0x100000001B3) + hashes[at[more] + k])
    order = np.lexsort((shingle, of))
    shingle, of = shingle[order], of[order]
    new = np.ones(len(of), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (of[1:] != of[:-1])
    return shingle[new], np.bincount(of[new], minlength=len(texts))


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over each non-empty set."""
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))[sizes > 0]
    out = np.zeros((len(starts), HASHES), dtype=np.uint32)
    if len(starts):
        odd = np.random.default_rng(11).integers(1, 2**63, (HASHES, 2), dtype=np.uint64) | np.uint64(1)
        for k, (factor, shift) in enumerate(odd):
            out[:, k] = np.minimum.reduceat(((shingles * factor + shift) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch, the fewest matches with which the similarity still reaches the limit with a chance of ``miss``.

    With m of n entries equal and no prior knowledge, the similarity follows a beta distribution.
    """
    x = (np.arange(20000) + 0.5) / 20000
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            chance = np.exp(log - log.max())
            if chance[x >= similarity].sum() >= miss * chance.sum():
                break
        out.append(m)
    return out


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or through others.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key of the
    group) and ``kept`` (whether the row has that key), one row for each row of
    ``docs``. Texts that are null or have no words stand alone. ``key`` must be
    unique and not null.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    prints = staged(docs.select("doc_id", _fingerprint(words)("text").alias("f")).select("doc_id", "f.*"))
    classes = prints.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
    sets = staged(classes.agg(F.min(F.struct("doc_id", "signature")).alias("m")).select("n_shingles", "set_a", "set_b", "m.*"))

    band = [F.xxhash64(F.lit(i), F.substring("signature", 1 + 4 * BAND_HASHES * i, 4 * BAND_HASHES)) for i in range(BANDS)]
    bands = sets.select("doc_id", F.explode(F.array(*band)).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(bands.join(shared, "bucket"))
    crowd = members.groupBy("doc_id").agg(F.sum("n").alias("crowd"))
    members = staged(members.join(crowd, "doc_id").select("bucket", "doc_id", "crowd"))
    shingles = staged(docs.join(crowd.select("doc_id"), "doc_id").select("doc_id", _shingles(words)("text").alias("shingles")))

    links = tested = None
    groups = members.select("doc_id", F.col("doc_id").alias("component")).distinct()
    for hubs_only in (True, True, False):
        placed = members.join(groups, "doc_id")
        best = F.max(F.struct("crowd", -F.col("doc_id"), "component"))
        main = placed.groupBy("bucket").agg(best.alias("hub"), F.min("component").alias("low"), F.max("component").alias("high"))
        main = main.where("low < high").select("bucket", F.col("hub.component").alias("main"), (-F.col("hub.col2")).alias("hub"))
        if hubs_only:
            if links is None:
                centres = main.select("bucket", F.col("hub").alias("centre"), F.col("main").alias("of"))
            else:
                outside = placed.join(main, "bucket").where("component <> main").groupBy("bucket").agg(best.alias("hub"))
                centres = outside.select("bucket", (-F.col("hub.col2")).alias("centre"), F.col("hub.component").alias("of"))
            pairs = placed.join(centres, "bucket").where("component <> of").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
        else:
            pairs = _pairs_beside_hubs(placed.join(main, "bucket").select("hub", "doc_id", "component").distinct(), shingles, percent)
        pairs = staged(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        if pairs.isEmpty():
            break
        tested = pairs if tested is None else tested.union(pairs)
        found = _confirmed(pairs, sets, shingles, percent, miss)
        links = found if links is None else links.union(found)
        linked = connected_components(links).withColumnRenamed("node", "doc_id")
        groups = staged(members.select("doc_id").distinct().join(linked, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component")))

    classes = sets.select("n_shingles", "set_a", "set_b", F.col("doc_id").alias("first")).join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
    found = prints.drop("signature").join(classes, ["n_shingles", "set_a", "set_b"], "left")
    component = F.coalesce("component", "first", "doc_id")
    return found.select(F.col("doc_id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _pairs_beside_hubs(near: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a hub and may be similar enough; no similar pair is missing.

    What two documents share is part of the hub or not. Either they have a
    shingle in common that the hub lacks, or all they share is in the hub, and
    then each must have enough in common with the hub.
    """
    share = percent / (100 + percent) - 1e-9
    hubs = shingles.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("theirs"))
    sets = near.join(hubs, "hub").join(shingles, "doc_id")
    sets = staged(sets.select("hub", "doc_id", "component", F.size("shingles").alias("n"), F.array_except("shingles", "theirs").alias("own")))
    sizes = ["hub", "doc_id", "component", "n", F.size("own").alias("n_own")]
    enough = lambda common: common >= share * (F.col("n_a") + F.col("n_b"))
    inside = F.least(F.expr("n_a - n_own_a"), F.expr("n_b - n_own_b"))
    other = (F.col("component_a") != F.col("component_b")) & (F.col("doc_id_a") < F.col("doc_id_b"))
    sides = lambda rows, on: [rows.select(*on, *[F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "component", "n", "n_own")]) for side in "ab"]
    columns = [F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")]

    left, right = sides(_rarest(sets.select(*sizes, F.explode("own").alias("shingle")), percent), ["hub", "shingle"])
    beside = left.join(right, ["hub", "shingle"]).where(other & enough(F.least("n_own_a", "n_own_b") + inside))

    least = sets.groupBy("hub").agg(F.min("n").alias("least"))
    close = sets.select(*sizes).join(least, "hub").where(F.expr("n - n_own") >= share * (F.col("n") + F.col("least")))
    left, right = sides(close, ["hub"])
    within = left.join(right, "hub").where(other & enough(inside))
    return beside.select(columns).union(within.select(columns)).distinct()


def _rarest(own: DataFrame, percent: int) -> DataFrame:
    """The rows of ``own`` by which similar documents meet: of each document's shingles beside the hub, the rarest.

    Similar documents lack at most ``n - least`` of each other's ``n`` shingles,
    ``least`` being ``percent`` of ``n``. In any order that holds for both, the first
    shingle they share thus is among the first ``n - least + 1`` of each. Rare ones come
    first, so that common word sequences seldom bring documents together.
    """
    seen = own.groupBy("hub", "shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    document = ["hub", "doc_id", "component", "n", "n_own"]
    ranked = own.join(seen, ["hub", "shingle"]).groupBy(document).agg(F.sort_array(F.collect_list(F.struct("seen", "shingle"))).alias("common"))
    # Shingles that no other document has come before these.
    places = F.expr(f"int(n - ceil({percent} * n / 100.0) + 1 - (n_own - size(common)))")
    return ranked.select(*document, F.explode(F.slice("common", 1, F.greatest(places, F.lit(0)))).alias("s")).select(*document, "s.shingle")


def _fingerprint(words: int):
    @F.pandas_udf("n_shingles long, set_a long, set_b long, signature binary")
    def fingerprint(texts: pd.Series) -> pd.DataFrame:
        data, parts = [as_bytes(t) for t in texts], []
        for a, b in slices(data):
            found, sizes = shingle_sets(data[a:b], words)
            part = pd.DataFrame({"n_shingles": sizes, "set_a": 0, "set_b": 0, "signature": None})
            some = np.flatnonzero(sizes)
            if len(some):
                starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))[some]
                # Two sums over a set's hashes, 128 bits together, stand for the set.
                for seed, name in ((1, "set_a"), (2, "set_b")):
                    part.loc[some, name] = np.add.reduceat(mix(found, seed), starts).view(np.int64)
                part.loc[some, "signature"] = pd.Series([row.tobytes() for row in signatures(found, sizes)], index=some, dtype=object)
            parts.append(part)
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"n_shingles": [], "set_a": [], "set_b": [], "signature": []})

    return fingerprint


def _shingles(words: int):
    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        data, rows = [as_bytes(t) for t in texts], []
        for a, b in slices(data):
            found, sizes = shingle_sets(data[a:b], words)
            rows += np.split(found.view(np.int64), np.cumsum(sizes)[:-1])
        return pd.Series(rows, index=texts.index, dtype=object)

    return shingles


def _confirmed(pairs: DataFrame, sets: DataFrame, shingles: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    least = least_matches(percent / 100, miss)

    @F.pandas_udf("boolean")
    def may_reach(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(s), dtype=np.uint32).reshape(-1, HASHES) for s in (left, right))
        alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
        for k, needed in enumerate(least):
            part = slice(k * STEP, (k + 1) * STEP)
            matches[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= needed]
        return pd.Series(np.isin(np.arange(len(a)), alive), index=left.index)

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    pairs = staged(pairs.where(may_reach("signature_a", "signature_b")).select("a", "b"))
    for side in ("a", "b"):
        pairs = pairs.join(shingles.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return staged(pairs.where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b"))


def document_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by shingles of two words."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), words=2)

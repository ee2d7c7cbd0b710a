"""Nearest neighbours by inner product with multiprobe p-stable hashing.

A vector is projected on random normal directions, and each projection is cut
in cells: the cells together name the vector's bucket, once for each table. A
neighbour of a query need not lie in the query's own bucket. Its projections
are normally distributed around those of the query, which gives every bucket a
chance of holding it. Buckets are visited from the likeliest on until the
chances add up to ``success``, and further ones while there are too few
candidates. The candidates of all tables are merged and
ranked by the exact inner product.

For inner products, vectors get one more component that makes them equally
long; the nearest by distance is then the one with the largest inner product.
That works for vectors of similar length, so they are hashed in bands: the
longest come first, and a band is left out only if none of its vectors can be
among the nearest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voclens.sources.tables import table_path


@dataclass(frozen=True)
class HashTables:
    """``closeness``: the cosine at which neighbours are expected; nearer ones are found more surely."""

    dimensions: int
    tables: int = 3
    functions: int = 4
    width: float = 1.2
    closeness: float = 0.35
    success: float = 0.6
    seed: int = 17

    #: Cells on either side of zero; the outermost ones are open.
    REACH = 2

    def _directions(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return rng.normal(size=(self.tables, self.functions, self.dimensions + 1)), rng.uniform(0, self.width, (self.tables, self.functions))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each vector of length one, for each table."""
        directions, shifts = self._directions()
        cells = np.floor((np.einsum("nd,tfd->ntf", vectors, directions, optimize=True) + shifts) / self.width)
        cells = np.clip(cells, -self.REACH, self.REACH).astype(np.int64) + self.REACH
        return cells @ (2 * self.REACH + 1) ** np.arange(self.functions)

    def probes(self, query: np.ndarray) -> np.ndarray:
        """For each table and bucket, the chance that a neighbour of this query of length one lies in a likelier bucket."""
        directions, shifts = self._directions()
        edges = np.arange(-self.REACH + 1, self.REACH + 1) * self.width
        spread = sqrt(2 * (1 - self.closeness**2))
        out = np.zeros((self.tables, (2 * self.REACH + 1) ** self.functions))
        for t in range(self.tables):
            chance = np.ones(1)
            for middle, shift in zip(self.closeness * directions[t] @ query, shifts[t], strict=True):
                below = np.array([0.5 * (1 + erf((e - shift - middle) / spread)) for e in edges])
                chance = np.outer(np.diff(np.concatenate(([0.0], below, [1.0]))), chance).ravel()
            order = np.argsort(-chance, kind="stable")
            out[t, order[1:]] = np.cumsum(chance[order])[:-1]
        return out


def _usable(vector: Column) -> Column:
    """Vectors that have a direction: not null or zero, every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _first_copies(count: int):
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("id")
            yield batch[batch.groupby("same").cumcount() < count]

    return keep


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", count: int = 20, hashing: HashTables | None = None, part_rows: int = 20000) -> DataFrame:
    """The ``count`` nearest rows found for each row where ``is_query`` holds: ``query_id``, ``rank``, ``id``, ``score``.

    Nearest means largest inner product; ties go to the smaller key, and a row
    is no neighbour of itself. Vectors that are null or zero, or hold a null or
    a number that is not finite, take no part. All others must have the same
    number of components. Rows are dealt at random to parts of about
    ``part_rows``, and all queries visit every part.
    """
    rows = vectors.where(_usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    facts = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dimensions")).first()
    hashing = hashing or HashTables(facts["dimensions"] or 1)
    parts = max(1, facts["n"] // part_rows)

    # Of equal vectors, only the first ones can be among the nearest; a vector with very many copies is no burden then.
    same = rows.select("id", "vector", F.xxhash64("vector").alias("same"))
    same = same.mapInPandas(_first_copies(count + 1), same.schema)
    first = Window.partitionBy("same", "vector").orderBy("id")
    data = same.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= count + 1).select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), "id", "vector")
    queries = rows.where("is_query").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "id", "vector")

    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(data) and len(queries):
            data = data.sort_values("id")
            ids, x = data["id"].to_numpy(), np.stack(data["vector"].to_list())
            length = np.linalg.norm(x, axis=1)
            doubling, bands = np.frexp(length)[1], []
            for d in np.unique(doubling)[::-1]:
                rows = np.flatnonzero(doubling == d)
                longest = length[rows].max() or 1.0
                scaled = x[rows] / longest
                rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
                bands.append((longest, rows, hashing.buckets(np.column_stack((scaled, rest)))))
            for query_id, q in zip(queries["id"], queries["vector"], strict=True):
                size = np.linalg.norm(q)
                before = hashing.probes(np.append(q / size, 0.0))
                candidates, score = np.zeros(0, np.int64), np.zeros(0)
                for longest, rows, buckets in bands:
                    if len(score) >= count and np.partition(score, -count)[-count] > size * longest:
                        break
                    reached = np.min([before[t][buckets[:, t]] for t in range(hashing.tables)], axis=0)
                    reached[ids[rows] == query_id] = np.inf
                    visited = reached < hashing.success
                    if visited.sum() < count:
                        visited = (reached <= np.partition(reached, min(count, len(rows)) - 1)[min(count, len(rows)) - 1]) & (reached < np.inf)
                    candidates = np.concatenate((candidates, rows[visited]))
                    score = np.concatenate((score, np.einsum("nd,d->n", x[rows[visited]], q)))
                if len(score) > count:
                    near = score >= np.partition(score, -count)[-count]
                    candidates, score = candidates[near], score[near]
                order = np.lexsort((ids[candidates], -score))[:count]
                found.append(pd.DataFrame({"query_id": query_id, "id": ids[candidates[order]], "score": score[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = data.groupBy("part").cogroup(queries.groupBy("part")).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")


def embedding_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")

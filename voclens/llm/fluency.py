"""Document scores from a masked language model.

A small network predicts every word of a text from the three words on either
side. The logarithms of these probabilities, summed over all words, are the
pseudo-likelihood of the text; their mean tells fluent text from noise.

Every word that the corpus uses often enough has its own place in the network,
so the vocabulary grows with the corpus. The words are the leaves of a binary
tree, and the network decides at each fork on the way to a word: the cost of a
word grows with the depth of the tree only. Rarer words share leaves, and the
chance of such a leaf is divided among its words by their counts.

The counts come from the whole corpus. The network is trained where the data
are: in each round, every task starts from the same weights, learns from masked
words of its own documents, and the results are averaged, weighted by the
number of words learned from.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.llm.staging import staged
from voclens.llm.text_arrays import as_bytes, lay_out, slices, word_hashes
from voclens.sources.tables import table_path

#: Words on either side that the network sees.
SIDE = 3
_OFFSETS = np.array([o for o in range(-SIDE, SIDE + 1) if o])
#: Weights in one row when the tasks' networks are averaged.
PIECE = 1 << 12
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the frequent words. All others share ``rare`` classes, by hash.

    ``counts`` has the running words of each class, and ``rare_words`` the rare
    words that occur more than once: ``word`` and ``n``.
    """

    frequent: np.ndarray
    counts: np.ndarray
    rare_words: DataFrame | None = None
    rare: int = 64

    @property
    def size(self) -> int:
        return len(self.frequent) + self.rare

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        found = len(self.frequent) + (hashes % np.uint64(self.rare)).astype(np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == hashes, at, found)
        return found

    def for_tasks(self) -> "Vocabulary":
        """The part that can be sent to tasks."""
        return replace(self, rare_words=None)


@dataclass(frozen=True)
class Tree:
    """Ways from the root to each class.

    Most words turn off within the first forks, which are the last ones in order: row ``exits[c]`` of ``upper``
    has the turns of class ``c`` at the last ``upper.shape[1]`` forks, 1 for right, -1 for left and 0 where it does
    not pass. From there on its way is ``forks[starts[c]:starts[c + 1]]``, with its turns in ``turns``.
    """

    exits: np.ndarray
    upper: np.ndarray
    starts: np.ndarray
    forks: np.ndarray
    turns: np.ndarray
    #: For each fork, the running words below it, and the logarithm of how many more lie right than left.
    below: np.ndarray
    lean: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, upper: int = 64) -> "Tree":
        """The tree with the shortest ways for these counts, by Huffman's method."""
        size = len(counts)
        heap = [(max(int(n), 1), i) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        above, turn = np.zeros(2 * size - 1, np.int64), np.ones(2 * size - 1, np.float32)
        left, right = np.zeros(size - 1), np.zeros(size - 1)
        for fork in range(size - 1):
            a, i = heapq.heappop(heap)
            b, j = heapq.heapreplace(heap, (a + heap[0][0], size + fork))
            above[[i, j]], turn[i], left[fork], right[fork] = size + fork, -1, a, b
        upper = min(upper, size - 1)
        # Two rows for each upper fork: the way to it, and then left or right.
        first, table = 2 * size - 1 - upper, np.zeros((2 * upper, upper), np.float32)
        row = lambda node: 2 * (above[node] - first) + (turn[node] > 0)
        for node in range(2 * size - 2, first - 1, -1):
            if node < 2 * size - 2:
                table[2 * (node - first) : 2 * (node - first) + 2] = table[row(node)]
            table[2 * (node - first) : 2 * (node - first) + 2, node - first] = -1, 1
        leaves, at, steps, exits = np.arange(size), np.arange(size), [], np.zeros(size, np.int32)
        while len(leaves):
            out = above[at] >= first
            exits[leaves[out]] = row(at[out])
            leaves, at = leaves[~out], at[~out]
            steps.append((leaves, above[at] - size, turn[at]))
            at = above[at]
        leaves, forks, turns = (np.concatenate(c) for c in zip(*steps, strict=True))
        order = np.argsort(leaves, kind="stable")
        starts = np.searchsorted(leaves[order], np.arange(size + 1))
        return cls(exits, table, starts, forks[order].astype(np.int32), turns[order].astype(np.int8), (left + right).astype(np.float32), np.log(right / left))

    def ways(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which of these classes lie below the upper forks; the forks and turns from there on, one way behind the other, where each begins, and its length."""
        steps = self.starts[classes + 1] - self.starts[classes]
        deep = np.flatnonzero(steps)
        steps = steps[deep]
        begin = np.cumsum(steps) - steps
        at = np.arange(steps.sum()) + np.repeat(self.starts[classes[deep]] - begin, steps)
        return deep, self.forks[at], self.turns[at], begin, steps


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row; rows may repeat."""
    if table.shape[1] % 2 == 0:
        # As complex numbers, two weights are added at once.
        table, values = table.view(np.complex64), values.view(np.complex64)
    width = table.shape[1]
    np.add.at(table.reshape(-1), (rows[:, None] * width + np.arange(width)).ravel(), values.ravel())


@dataclass
class Network:
    """``words``: what each class adds to the hidden layer, times the row of ``sides`` for its offset; the last class stands for the edge of a text.

    ``forks`` weighs the hidden layer at each fork of the tree; its last column is the bias.
    """

    tree: Tree
    words: np.ndarray
    sides: np.ndarray
    forks: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray, hidden: int = 16) -> "Network":
        """A network that gives each class its share of the running words, whatever stands beside it."""
        tree = Tree.of(counts)
        forks = np.zeros((len(counts) - 1, hidden + 1), np.float32)
        forks[:, -1] = tree.lean
        rng = np.random.default_rng(1)
        return cls(tree, rng.normal(0, 0.3, (len(counts) + 1, hidden)).astype(np.float32), rng.normal(0, 1, (len(_OFFSETS), hidden)).astype(np.float32), forks)

    def flat(self) -> np.ndarray:
        return np.concatenate((self.words.ravel(), self.sides.ravel(), self.forks.ravel()))

    def piece(self, at: int, size: int) -> np.ndarray:
        """Weights ``at`` to ``at + size`` of ``flat``."""
        parts = []
        for table in (self.words, self.sides, self.forks):
            parts.append(table.reshape(-1)[max(at, 0) : max(at + size, 0)])
            at -= table.size
        return np.concatenate(parts)

    def filled(self, values: np.ndarray) -> "Network":
        a, b = self.words.size, self.words.size + self.sides.size
        return Network(self.tree, values[:a].reshape(self.words.shape), values[a:b].reshape(self.sides.shape), values[b:].reshape(self.forks.shape))

    def _hidden(self, beside: np.ndarray) -> np.ndarray:
        """The hidden layer for the weights of the words beside each position, with a 1 behind it for the bias."""
        hidden = np.ones((len(beside), self.forks.shape[1]), np.float32)
        hidden[:, :-1] = np.einsum("noh,oh->nh", beside, self.sides)
        np.tanh(hidden[:, :-1], out=hidden[:, :-1])
        return hidden

    def predict(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-chance of the class that stands at each of the positions ``at`` of a padded text."""
        classes, tree = words[at], self.tree
        hidden = self._hidden(self.words.take(words[at[:, None] + _OFFSETS], axis=0))
        turns = tree.upper.take(tree.exits[classes], axis=0)
        lean = hidden @ self.forks[len(self.forks) - turns.shape[1] :].T
        lean *= turns
        # Forks that a way does not pass have lean 0 and no part in its chance.
        logs = -np.einsum("nk,nk->n", _cost(lean), np.abs(turns)).astype(np.float64)
        deep, forks, turns, begin, steps = tree.ways(classes)
        if len(deep):
            lean = np.einsum("nh,nh->n", hidden.take(np.repeat(deep, steps), axis=0), self.forks.take(forks, axis=0)) * turns
            logs[deep] -= np.add.reduceat(_cost(lean), begin, dtype=np.float64)
        return logs

    def learn(self, words: np.ndarray, at: np.ndarray, rate: float, shares: np.ndarray) -> None:
        """One step of gradient descent on the words at ``at``; ``shares`` has the part of each class in the running words.

        A row that many words of the batch use moves by about the mean of what they ask for.
        """
        classes, tree, beside = words[at], self.tree, words[at[:, None] + _OFFSETS]
        near = self.words.take(beside, axis=0)
        hidden = self._hidden(near)
        many = np.float32(len(at) / tree.below[-1])
        turns = tree.upper.take(tree.exits[classes], axis=0)
        upper = self.forks[len(self.forks) - turns.shape[1] :]
        pull = _pull(hidden @ upper.T, turns)
        back = pull @ upper[:, :-1]
        moves = (pull.T @ hidden) * (np.float32(rate) / np.maximum(1, tree.below[len(self.forks) - len(upper) :] * many))[:, None]
        deep, forks, turns, begin, steps = tree.ways(classes)
        if len(deep):
            short, weights = hidden.take(np.repeat(deep, steps), axis=0), self.forks.take(forks, axis=0)
            pull = _pull(np.einsum("nh,nh->n", short, weights), turns)
            weights *= pull[:, None]
            back[deep] += np.add.reduceat(weights, begin, axis=0)[:, :-1]
            short *= (np.float32(rate) * pull / np.maximum(1, tree.below[forks] * many))[:, None]
            _add_rows(self.forks, forks, short)
        upper += moves
        back *= (1 - hidden[:, :-1] ** 2) * np.float32(rate)
        turn = np.einsum("nh,noh->oh", back, near) / np.float32(len(at))
        np.multiply(back[:, None], self.sides, out=near)
        near /= np.maximum(1, shares[beside] * np.float32(beside.size))[:, :, None]
        _add_rows(self.words, beside.ravel(), near.reshape(beside.size, -1))
        self.sides += turn


def _cost(lean: np.ndarray) -> np.ndarray:
    """``log(1 + exp(-lean))``, also for numbers whose exponential is too large."""
    cost = np.abs(lean)
    np.exp(np.negative(cost, out=cost), out=cost)
    cost += 1
    np.log(cost, out=cost)
    cost -= np.minimum(lean, 0)
    return cost


def _pull(lean: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """How much each fork should lean further towards its turn."""
    lean *= turns
    np.minimum(lean, np.float32(60), out=lean)
    np.exp(lean, out=lean)
    lean += 1
    return np.divide(turns, lean, out=lean)


def changes(new: np.ndarray, old: np.ndarray) -> tuple[bytes, bytes]:
    """Which weights differ, as bits, and their new values."""
    return np.packbits(new != old).tobytes(), new[new != old].tobytes()


def changed(old: np.ndarray, which: bytes, values: bytes) -> np.ndarray:
    """The new weights, from the old ones and their ``changes``."""
    new = old.copy()
    new[np.unpackbits(np.frombuffer(which, np.uint8), count=len(old)).astype(bool)] = np.frombuffer(values, np.float32)
    return new


def _padded(texts: list, vocabulary: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts as word classes with edges around each text: first text, classes, positions of words, their text, and their hashes."""
    data = [as_bytes(t.lower()) if isinstance(t, str) else b"" for t in texts]
    for a, b in slices(data):
        flat, starts = lay_out(data[a:b])
        hashes, first, _ = word_hashes(flat, _WHITE)
        of = np.searchsorted(starts, first, side="right") - 1
        at = np.arange(len(of)) + SIDE * (of + 1)
        words = np.full(len(of) + SIDE * (b - a + 1), vocabulary.size)
        words[at] = vocabulary.classes(hashes)
        yield a, words, at, of, hashes


def count_words(docs: DataFrame, text: str, least: int) -> Vocabulary:
    """Counts over the whole corpus; words that occur at least ``least`` times are frequent."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [as_bytes(t.lower()) for t in batch["text"] if isinstance(t, str)]
            found = [word_hashes(lay_out(data[a:b])[0], _WHITE)[0] for a, b in slices(data)]
            if found:
                words, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    words = docs.select(F.col(text).alias("text")).mapInPandas(counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = staged(words)
    top = words.where(F.col("n") >= least).toPandas().assign(word=lambda t: t["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    vocabulary = Vocabulary(top["word"].to_numpy(np.uint64), top["n"].to_numpy(np.int64))

    @F.pandas_udf("long")
    def rare_class(hashes: pd.Series) -> pd.Series:
        return pd.Series((hashes.to_numpy(np.int64).view(np.uint64) % np.uint64(rare)).astype(np.int64))

    rare = vocabulary.rare
    others = words.where(F.col("n") < least)
    sums = others.groupBy(rare_class("word").alias("at")).agg(F.sum("n").alias("n")).toPandas()
    shared = np.zeros(rare, np.int64)
    shared[sums["at"].to_numpy(np.int64)] = sums["n"]
    return replace(vocabulary, counts=np.concatenate((vocabulary.counts, shared)), rare_words=others.where("n > 1"))


def for_training(docs: DataFrame) -> DataFrame:
    """The documents in one partition for each core at most.

    Each partition trains a network of its own and sends it. With a partition for every few MB of text, both the
    number of networks and their size would grow with the corpus.
    """
    return docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)


def train_network(docs: DataFrame, text: str, vocabulary: Vocabulary, rounds: int = 2, masked: int = 2, rate: float = 0.1, batch: int = 1024) -> Network:
    """Train on every document; each round predicts another one of every ``masked`` words, so ``masked`` rounds predict them all."""
    network, vocabulary = Network.fresh(vocabulary.counts), vocabulary.for_tasks()
    # The edge of a text may stand beside every word.
    shares = np.append(vocabulary.counts / max(1, vocabulary.counts.sum()), 1).astype(np.float32)
    for turn in range(rounds):
        start = network

        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, shares, start))

        def learn(batches: Iterator[pd.DataFrame], shared: Broadcast = shared, turn: int = turn) -> Iterator[pd.DataFrame]:
            vocabulary, shares, start = shared.value
            own, n = start.filled(start.flat().copy()), 0
            for part in batches:
                for _, words, at, _, _ in _padded(list(part["text"]), vocabulary):
                    some = np.random.default_rng(turn).permutation(at[turn % masked :: masked])
                    for i in range(0, len(some), batch):
                        own.learn(words, some[i : i + batch], rate, shares)
                    n += len(some)
            if n:
                # A task meets a part of the vocabulary, and only what that changed is sent.
                weights, before = own.flat(), start.flat()
                for i in range(0, len(weights), PIECE):
                    which, values = changes(weights[i : i + PIECE], before[i : i + PIECE])
                    yield pd.DataFrame({"at": [i], "which": [which], "weights": [values], "n": [n]})

        def mean(pieces: pd.DataFrame, *, shared: Broadcast = shared) -> pd.DataFrame:
            before = shared.value[2].piece(int(pieces["at"].iloc[0]), PIECE)
            total = sum(changed(before, *change) * float(n) for *change, n in zip(pieces["which"], pieces["weights"], pieces["n"], strict=True))
            return pd.DataFrame({"at": pieces["at"][:1], "weights": [(total / pieces["n"].sum()).astype(np.float32).tobytes()]})

        learned = for_training(docs.select(F.col(text).alias("text"))).mapInPandas(learn, "at long, which binary, weights binary, n long")
        means = learned.groupBy("at").applyInPandas(mean, "at long, weights binary").toPandas()
        shared.destroy()
        if len(means):
            network = start.filled(np.frombuffer(b"".join(means.sort_values("at")["weights"]), np.float32))
    return network


def score_fluency(docs: DataFrame, vocabulary: Vocabulary, network: Network, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` and ``mean_log_likelihood``; columns of those names are replaced.

    Null texts and texts without words have no words, likelihood 0 and no mean.
    A word that the counted corpus lacks is as likely as one that occurs there once.
    The result is written once; without ``keep_text`` it leaves the texts out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.for_tasks(), network))

    @F.pandas_udf("n long, total double, rare array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        vocabulary, network = shared.value
        n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        rare = [np.zeros(0, np.int64)] * len(texts)
        class_size = np.log(np.maximum(1, vocabulary.counts))
        for first, words, at, of, hashes in _padded(list(texts), vocabulary):
            if len(at):
                logs = np.concatenate([network.predict(words, at[i : i + 4096]) for i in range(0, len(at), 4096)])
                others = np.flatnonzero(words[at] >= len(vocabulary.frequent))
                logs[others] -= class_size[words[at[others]]]
                total += np.bincount(first + of, logs, len(texts))
                n += np.bincount(first + of, minlength=len(texts))
                own, begin = np.unique(of[others], return_index=True)
                for i, part in zip(own, np.split(hashes[others].view(np.int64), begin[1:]), strict=False):
                    rare[first + i] = part
        return pd.DataFrame({"n": n, "total": total, "rare": rare})

    # The tasks take every rare word for one that occurs once. What its count adds is joined here.
    scored = docs.drop("n_words", "mean_log_likelihood").withColumn("log_likelihood", score(F.col(text)))
    scored = scored if keep_text else scored.drop(text)
    scored = staged(scored.withColumn("log_likelihood", F.struct("log_likelihood.*", F.monotonically_increasing_id().alias("row"))))
    rare = scored.select("log_likelihood.row", F.explode("log_likelihood.rare").alias("word")).join(vocabulary.rare_words, "word")
    more = rare.groupBy("row").agg(F.sum(F.log("n")).alias("more")).select(F.struct("row", "more").alias("mean_log_likelihood"))
    found = scored.join(more, F.col("log_likelihood.row") == F.col("mean_log_likelihood.row"), "left")
    total = F.col("log_likelihood.total") + F.coalesce("mean_log_likelihood.more", F.lit(0.0))
    found = found.withColumns({"n_words": F.col("log_likelihood.n"), "log_likelihood": total})
    return found.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_fluency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    vocabulary = count_words(docs, "text", 20)
    found = score_fluency(docs, vocabulary, train_network(docs, "text", vocabulary), keep_text=False)
    return found.select("doc_id", "n_words", "log_likelihood", "mean_log_likelihood")

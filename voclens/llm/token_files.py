"""Token ids of a corpus in compressed files that can be read from any position.

The files are a Parquet table of blocks. A block holds the ids of consecutive
documents, compressed by repeated pair replacement (see ``grammar``):

* ``part``, ``place``: the writing task, in order of the documents, and the
  number of ids that this task wrote before the block
* ``doc_ids``, ``counts``: the documents of the block and their numbers of ids
* ``first_rule``: ids below it are token ids, those from it on are rules
* ``rules``, ``lengths``, ``symbols``: for each piece of at most PIECE_IDS ids,
  the pairs behind its rules, the number of ids behind each rule, and the
  compressed sequence; little-endian numbers of 32 bits

A document never spans two blocks; one of any length spans pieces of its own.
"""

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voclens.llm.grammar import Grammar, compress, expand
from voclens.llm.ordering import totals_before
from voclens.session import work_dir
from voclens.sources.tables import table_path

#: Ids that are compressed together; the arrays made on the way take some 60 bytes for each.
PIECE_IDS = 1 << 20
#: Characters of a text that are split into words at once.
CUT_CHARS = 1 << 20
#: A worker remembers the last words that it met, up to twice this number, some 200 bytes each.
KEPT_WORDS = 200_000

#: How byte-level tokenizers write a space.
SPACE = "Ġ"
#: Marks that often follow a word.
MARKS = ".,;:!?"

BLOCK_SCHEMA = (
    "part int, place long, doc_ids array<long>, counts array<long>, first_rule int, "
    "rules array<binary>, lengths array<binary>, symbols array<binary>"
)
_WORD_START = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")


class CorpusEncoder:
    """Token ids of whole texts by the tokenizers library.

    Byte-level tokenizers never join a word to the space before the next one,
    so a text's ids are those of its words. Each worker keeps the words it has
    met, and the library sees only new ones. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self.core = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        self.by_word = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space") and not parts.get("normalizer")
        self.begins = np.zeros(self.core.get_vocab_size(with_added_tokens=True), dtype=bool)
        self.begins[[i for token, i in self.core.get_vocab().items() if token.startswith(SPACE)]] = True
        self.words: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _call(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=np.uint32).tobytes() for e in self.core.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; at most about CUT_CHARS characters are split into words at a time."""
        found: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.uint32)] for _ in texts]
        waiting, size = [], 0
        for i, text in enumerate(texts):
            at = 0
            while at < len(text):
                cut = _WORD_START.search(text, at + CUT_CHARS) if self.by_word else None
                end = cut.start() if cut else len(text)
                waiting.append((found[i], text[at:end]))
                size, at = size + end - at, end
                if size >= CUT_CHARS:
                    self._encode(waiting)
                    waiting, size = [], 0
        self._encode(waiting)
        return [np.concatenate(parts) for parts in found]

    def _encode(self, waiting: list[tuple[list[np.ndarray], str]]) -> None:
        """Append the ids of each text to the list beside it."""
        if not waiting:
            return
        if not self.by_word:
            for (to, _), ids in zip(waiting, self._call([text for _, text in waiting]), strict=True):
                to.append(np.frombuffer(ids, dtype=np.uint32))
            return
        if len(self.words) > KEPT_WORDS:
            self.words, self.before = {}, self.words
        split = [self._words(text) for _, text in waiting]
        coded = pa.array([w for words in split for w in words]).dictionary_encode()
        different, word = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        self._learn([w for w in different if w not in self.words])
        data = [self.words[w] for w in different]
        ids, sizes = np.frombuffer(b"".join(data), dtype=np.uint32), np.array([len(d) for d in data]) // 4
        # The ids of all words in turn: each word's run starts where its own ids start.
        shift, sizes = (np.cumsum(sizes) - sizes)[word], sizes[word]
        ends = np.cumsum(sizes)
        ids = ids[np.repeat(shift - ends + sizes, sizes) + np.arange(ends[-1])]
        texts_end = ends[np.cumsum([len(words) for words in split]) - 1]
        for (to, _), part in zip(waiting, np.split(ids, texts_end[:-1]), strict=True):
            to.append(part)

    def _learn(self, new: list[str]) -> None:
        """Add words to ``words``, from what was known before or by the library."""
        known = self.words
        known.update({w: self.before[w] for w in new if w in self.before})
        # Byte-level tokenizers part a letter from a mark behind it, so both can be known from other words.
        marked = {w: (stem, w[len(stem) :]) for w in new if w not in known and (stem := w.rstrip(MARKS)) != w and stem[-1:].isalpha()}
        wanted = {w for w in new if w not in marked} | {part for stem, marks in marked.values() for part in (stem, " " + marks)}
        wanted = [w for w in wanted if w not in known]
        # A leading space marks what has no space in front of it in the text.
        spaced = [w for w in wanted if " " in w]
        known.update(zip(spaced, self._call([w[1:] if w[0] == " " else " " + w for w in spaced]), strict=True))
        # The others go in few calls; the ids that stand for a space and more tell where each word begins.
        others = [w for w in wanted if " " not in w]
        calls = [others[at : at + 512] for at in range(0, len(others), 512)]
        for some, data in zip(calls, self._call(["".join([" " + w for w in some]) for some in calls]), strict=True):
            bounds = [*(np.flatnonzero(self.begins[np.frombuffer(data, dtype=np.uint32)]) * 4).tolist(), len(data)]
            known.update(zip(some, [data[a:b] for a, b in pairwise(bounds)], strict=True))
        known.update({w: known[stem] + known[" " + marks] for w, (stem, marks) in marked.items()})

    @staticmethod
    def _words(text: str) -> list[str]:
        # A space in front of another one belongs to the run of spaces and not to a word.
        words = _WORD_START.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
        words[0] = " " + words[0]
        return words


@lru_cache(maxsize=2)
def _encoder(definition: str) -> CorpusEncoder:
    """One encoder for each Python worker and tokenizer."""
    return CorpusEncoder(definition)


def read_tokenizer(path: str) -> str:
    """A tokenizer's JSON file, from a path that the driver can open; its content travels to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_tokens(docs: DataFrame, definition: str, folder: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text", piece_ids: int = PIECE_IDS) -> None:
    """Encode every text and write the ids to ``folder``, in ascending order of ``doc_id``.

    Each document ends with ``end_id``; a null or empty text has that id alone.
    Repeated documents are written as often as they occur, one without an id first.
    """
    first_rule = max(Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True), end_id + 1)
    columns = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        names, held, size, place = [], [], 0, 0

        def block() -> pd.DataFrame:
            ids = np.concatenate(held)
            packed = [compress(ids[at : at + piece_ids], first_rule) for at in range(0, len(ids), piece_ids)]
            row = (
                part, place, names, [len(x) for x in held], first_rule, [g.rules.tobytes() for g in packed],
                [g.lengths.tobytes() for g in packed], [g.symbols.tobytes() for g in packed],
            )
            return pd.DataFrame([row], columns=columns)

        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            encoded = (ids for at in range(0, len(texts), 256) for ids in encoder.encode(texts[at : at + 256]))
            for name, ids in zip(batch["doc_id"], encoded, strict=True):
                if size and size + len(ids) >= piece_ids:
                    yield block()
                    names, held, size, place = [], [], 0, place + size
                names.append(None if pd.isna(name) else int(name))
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
        if size:
            yield block()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(pack, BLOCK_SCHEMA).write.parquet(folder)


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks with ``start``, the number of ids before each one in the corpus."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    held = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row for each writing task: small enough to send everywhere.
    before = totals_before(blocks, "part", held)
    return blocks.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("place")).withColumn("size", held)


def _pieces(row: object) -> Iterator[Grammar]:
    for rules, lengths, symbols in zip(row.rules, row.lengths, row.symbols, strict=True):
        yield Grammar(row.first_rule, np.frombuffer(rules, np.uint32).reshape(-1, 2), np.frombuffer(lengths, np.uint32), np.frombuffer(symbols, np.uint32))


def map_documents(spark: SparkSession, folder: str, function: Callable[[np.ndarray], tuple], columns: str) -> DataFrame:
    """Apply ``function`` to the ids of each document in ``folder``: ``doc_id``, ``start`` (ids of all documents before it) and ``columns``."""
    names = ["doc_id", "start", *[c.split()[0] for c in columns.split(", ")]]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.concatenate([expand(piece) for piece in _pieces(row)])
                ends = np.cumsum(row.counts)
                parts = np.split(ids, ends[:-1])
                found = [(doc, row.start + int(end) - len(x), *function(x)) for doc, end, x in zip(row.doc_ids, ends, parts, strict=True)]
                out = pd.DataFrame(found, columns=names)
                yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return _blocks(spark, folder).drop("part", "place", "before", "size").mapInPandas(read, f"doc_id long, start long, {columns}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: ``doc_id``, ``start`` and its ``token_ids``."""
    return map_documents(spark, folder, lambda ids: (ids.astype(np.int32),), "token_ids array<int>")


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Ids ``start`` to ``stop`` of the whole corpus, in rows of consecutive ids with their ``start``.

    Only blocks and pieces that reach into the range are read, and only as far as needed.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                at = row.start
                for piece in _pieces(row):
                    made = piece.symbols >= piece.first_rule
                    size = int((~made).sum() + piece.lengths[piece.symbols[made] - piece.first_rule].sum(dtype=np.int64))
                    low, high = max(start, at), min(stop, at + size)
                    if low < high:
                        yield pd.DataFrame({"start": [low], "token_ids": [expand(piece, low - at, high - at).astype(np.int32)]})
                    at += size

    near = _blocks(spark, folder).where((F.col("start") < stop) & (F.col("start") + F.col("size") > start))
    return near.drop("part", "place", "before", "size", "doc_ids", "counts").mapInPandas(read, "start long, token_ids array<int>")


def document_digest(ids: np.ndarray) -> tuple[int, int]:
    """Number of ids, and CRC-32 of them as little-endian numbers of 32 bits."""
    return len(ids), zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))


def document_ids_job(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    definition = read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = f"{work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(spark.read.parquet(table_path(tables_dir, "documents")), definition, folder)
    return map_documents(spark, folder, document_digest, "n_tokens long, ids_crc32 long")

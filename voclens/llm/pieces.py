"""SentencePiece models run by the tokenizers library.

A ``.model`` file is a small protocol buffer. This module reads the pieces,
their scores and the normaliser settings from it, rebuilds the same model for
the tokenizers library, and encodes and decodes whole columns with it. The
tokens are those that the sentencepiece library gives; ``differs_from`` checks
that on any texts.
"""

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from voclens.sources.tables import table_path

MARK = "▁"
#: Kinds of piece in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: Characters that go to the tokenizer in one call; its results take about a hundred bytes for each token.
CALL_CHARS = 1 << 18
#: Words that a worker remembers before it starts afresh, some 200 bytes each.
KEPT_WORDS = 150_000
_WORD_START = re.compile(f"(?<!{MARK}){MARK}")


def _fields(data: bytes) -> Iterator[tuple[int, object]]:
    """Number and value of each field of a protocol-buffer message: int, float or bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        part = data[at : at + size]
        at += size
        yield key >> 3, struct.unpack("<f", part)[0] if key & 7 == 5 else part


@dataclass(frozen=True)
class PieceModel:
    """What a model file says. ``pieces`` holds text, score and kind, by token id."""

    pieces: tuple[tuple[str, float, int], ...]
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True


def parse_model(data: bytes) -> PieceModel:
    pieces, settings = [], {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode("utf-8"), piece.get(2, 0.0), piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            settings |= {"kind": trainer.get(3, UNIGRAM), "byte_fallback": bool(trainer.get(35, 0))}
        elif number == 3:
            rules = dict(_fields(value))
            settings |= {"charsmap": rules.get(2, b""), "dummy_prefix": bool(rules.get(3, 1)), "squeeze_spaces": bool(rules.get(4, 1))}
            if not rules.get(5, 1):
                raise ValueError("models that keep spaces unescaped are not supported")
    found = PieceModel(tuple(pieces), **settings)
    if found.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and byte-pair models are supported")
    if any(MARK in text.lstrip(MARK) for text, _, kind in pieces if kind == NORMAL):
        raise ValueError("models with pieces that span words are not supported")
    if any(kind == USER_DEFINED for *_, kind in pieces):
        raise ValueError("models with pieces defined by their user are not supported")
    return found


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every pair of pieces that forms another piece, the pair that merges first in front."""
    usable = {text for text, _, kind in model.pieces if kind == NORMAL}
    ranked = sorted((-score, i, text) for i, (text, score, kind) in enumerate(model.pieces) if kind == NORMAL and len(text) > 1)
    return [(text[:k], text[k:]) for _, _, text in ranked for k in range(1, len(text)) if text[:k] in usable and text[k:] in usable]


def _piece_bytes(text: str, kind: int) -> bytes:
    """What a piece stands for in a decoded text."""
    if kind == BYTE:
        return bytes([int(text[3:5], 16)])
    return {CONTROL: "", UNKNOWN: " \u2047 "}.get(kind, text.replace(MARK, " ")).encode("utf-8")


class PieceTokenizer:
    """Encodes and decodes with a model.

    No piece spans two words, so the tokens of a text are those of its words.
    Each worker keeps the words it has met, and the library sees only new ones.
    """

    def __init__(self, model: PieceModel):
        unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
        self.byte_ids: dict[int, int] = {}
        if model.kind == BPE:
            ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
            name = None if unknown is None else model.pieces[unknown][0]
            core = models.BPE(ids, _merges(model), unk_token=name, fuse_unk=True, byte_fallback=model.byte_fallback, cache_capacity=0)
        else:
            # A space never reaches the model, so text cannot match a piece with one. Scores stay, as that of an unknown character depends on the lowest.
            lowest = min((s for _, s, k in model.pieces if k == NORMAL), default=0.0)
            core = models.Unigram([(t, s) if k == NORMAL else (f" {i}", max(s, lowest)) for i, (t, s, k) in enumerate(model.pieces)], unknown, False)
            if model.byte_fallback:
                self.byte_ids = {int(t[3:5], 16): i for i, (t, _, k) in enumerate(model.pieces) if k == BYTE}
        self.unknown = unknown
        self.core = Tokenizer(core)
        steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
        if model.squeeze_spaces:
            steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Strip()]
        self.rules = normalizers.Sequence(steps) if steps else None
        self.prefix = model.dummy_prefix
        self.begins = np.array([text.startswith(MARK) for text, _, _ in model.pieces])
        self.bytes = [_piece_bytes(text, kind) for text, _, kind in model.pieces]
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        return [ids for at in range(0, len(texts), 256) for ids in self._encode(texts[at : at + 256])]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.rules:
            texts = [self.rules.normalize_str(t) for t in texts]
        # Where each space starts a word and nothing else looks like a space, a text is the list of its words.
        split = [t.split(" ") if self.prefix and t and "  " not in t and t[-1] != " " and t[0] != " " and MARK not in t else None for t in texts]
        self._learn({w for words in split if words for w in words if w not in self.words})
        known = self.words
        found = [
            np.frombuffer(b"".join([known[w] for w in words]), dtype=np.int32) if words else self._whole(MARK * self.prefix + t.replace(" ", MARK)) if t else np.zeros(0, np.int32)
            for t, words in zip(texts, split, strict=True)
        ]
        if len(known) > KEPT_WORDS:
            known.clear()
        return found

    def _call(self, parts: list[str]) -> list[np.ndarray]:
        found = [np.array(e.ids, dtype=np.int32) for e in self.core.encode_batch_fast(parts, add_special_tokens=False)]
        return [self._spelled(p, ids) if (ids == self.unknown).any() else ids for p, ids in zip(parts, found, strict=True)] if self.byte_ids else found

    def _spelled(self, part: str, ids: np.ndarray) -> np.ndarray:
        """The tokens of a text with the bytes of its unknown characters in their place."""
        places = self.core.encode(part, add_special_tokens=False).offsets
        spelled = [[self.byte_ids[b] for b in part[slice(*place)].encode()] if i == self.unknown else [i] for i, place in zip(ids, places, strict=True)]
        return np.concatenate(spelled).astype(np.int32)

    def _learn(self, new: set[str]) -> None:
        """Encode many words in few calls; the tokens that start with a mark tell where each word begins."""
        words = list(new)
        for at in range(0, len(words), 8192):
            some = words[at : at + 8192]
            ids = np.concatenate(self._call(["".join([MARK + w for w in some[i : i + 256]]) for i in range(0, len(some), 256)]))
            first = np.flatnonzero(self.begins[ids])
            found = np.split(ids, first[1:]) if len(first) == len(some) else self._call([MARK + w for w in some])
            self.words.update(zip(some, [f.tobytes() for f in found], strict=True))

    def _whole(self, clean: str) -> np.ndarray:
        """Tokens of a text with runs of spaces; long texts are cut in front of such runs, which changes no token."""
        parts, at = [], 0
        while at < len(clean):
            cut = _WORD_START.search(clean, at + CALL_CHARS)
            parts.append(clean[at : cut.start() if cut else len(clean)])
            at += len(parts[-1])
        return np.concatenate([self._call([p])[0] for p in parts])

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of tokens: their bytes, without the space that encoding put in front."""
        table = self.bytes
        found = [b"".join([table[i] for i in x]).decode("utf-8", "replace") for x in ids]
        return [t[1:] if self.prefix and t[:1] == " " else t for t in found]

    def differs_from(self, reference: object, texts: list[str]) -> list[str]:
        """The texts that ``reference``, a SentencePieceProcessor of the same file, encodes or decodes otherwise."""
        mine = self.encode(texts)
        back = self.decode(mine)
        return [t for t, a, b in zip(texts, mine, back, strict=True) if (r := reference.encode(t)) != a.tolist() or reference.decode(r) != b]


@lru_cache(maxsize=2)
def _tokenizer(data: bytes) -> PieceTokenizer:
    """One tokenizer for each Python worker and model."""
    return PieceTokenizer(parse_model(data))


def read_model(path: str) -> bytes:
    """A model file, from a path that the driver can open; its content travels to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` to every row; a column of that name is replaced. Null gives null, an empty text no tokens."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        found = _tokenizer(model).encode([t or "" for t in texts])
        return pd.Series([f if isinstance(t, str) else None for t, f in zip(texts, found, strict=True)], index=texts.index, dtype=object)

    return docs.withColumn("token_ids", encode(F.col(text)))


def decode_pieces(docs: DataFrame, model: bytes, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` to every row; a column of that name is replaced. Null gives null, no tokens an empty text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        found = _tokenizer(model).decode([[] if i is None else i for i in ids])
        return pd.Series([None if i is None else f for i, f in zip(ids, found, strict=True)], index=ids.index, dtype=object)

    return docs.withColumn("decoded", decode(F.col(token_ids)))


def check_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``round_trip``, whether decoding them gives the text back; columns of those names are replaced.

    A worker turns only a few hundred texts at a time into Python objects, and holds plain arrays of tokens for the others.
    """

    @F.arrow_udf("struct<token_ids: array<int>, round_trip: boolean>")
    def check(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(model)
        parts = []
        for at in range(0, len(texts), 256):
            some = texts.slice(at, 256).to_pylist()
            found = tokenizer.encode([t or "" for t in some])
            same = [t is None or t == back for t, back in zip(some, tokenizer.decode(found), strict=True)]
            ends = np.cumsum([0] + [len(f) for f in found])
            missing = pa.array([t is None for t in some])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found), pa.int32()), mask=missing)
            parts.append(pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["token_ids", "round_trip"]))
        kind = pa.struct([("token_ids", pa.list_(pa.int32())), ("round_trip", pa.bool_())])
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    found = docs.withColumn("_found", check(F.col(text)))
    return found.withColumns({"token_ids": F.col("_found.token_ids"), "round_trip": F.col("_found.round_trip")}).drop("_found")


def document_pieces_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, their number, and whether decoding them gives the document back.

    The model defaults to ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = read_model(model_path or default_model_path())
    return check_pieces(docs, model).select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "round_trip")


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

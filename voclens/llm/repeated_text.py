"""Removal of text that already stands in an earlier document.

Every byte covered by a string of 50 bytes (``length``) that also starts in a
document with a smaller key is removed. Finding those strings means sorting
all suffixes of the corpus, which no single machine can do, so they are dealt
out first:

1. Each string of 50 bytes is named after the smallest hash among its parts of
   20 bytes. Equal strings have equal names, and neighbouring strings mostly
   share theirs, so that a name stands for a piece of some 70 bytes.
2. A name that only one document has cannot belong to a repeated string. Most
   text is done with here, after moving four bytes for each piece.
3. Pieces with the other names meet by name. A suffix array over the different
   pieces of a name brings equal strings together, and each string learns the
   smallest key that has it.
4. The ranges to remove go back to their documents.

Pieces travel packed, many in one row, which takes a fraction of the space.
Rows are packed by ``parts``, a number that grows with the size of the corpus.
What a part finds out about documents is packed by blocks of documents, so that
no row stands for a single document in a single part.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.llm.suffixes import _ranges, packed_values, suffix_arrays
from voclens.llm.text_arrays import _powers, as_bytes, lay_out, mix, slices
from voclens.sources.tables import table_path

#: Bytes of a part that can name a string.
PART = 20
#: Text whose suffixes are sorted together, at some 60 bytes of memory for each of its own.
SORTED_BYTES = 1 << 20
#: Text for each part of the corpus.
PART_BYTES = 12 << 20


def named_pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, and for each piece: its text, where it starts, how many strings start in it, and its name."""
    flat, starts = lay_out(texts)
    none = np.zeros(0, np.int64)
    if len(flat) < length:
        return flat, none, none, none, none.astype(np.uint64)
    part = min(PART, length)
    up, down = _powers(len(flat) + 1)
    total = np.zeros(len(flat) + 1, dtype=np.uint64)
    np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * up[: len(flat)], out=total[1:])
    names = mix((total[part:] - total[:-part]) * down[: len(flat) - part + 1])
    span, window = 1, length - part + 1
    while span < window:
        step = min(span, window - span)
        names = np.minimum(names[:-step], names[step:])
        span += step
    # Strings that would reach into the next text do not count.
    text = np.repeat(np.arange(len(texts)), np.diff(starts))[: len(names)]
    valid = np.arange(len(names)) + length < starts[text + 1]
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & valid)
    end = np.append(np.flatnonzero(new), len(names))
    reach = end[np.searchsorted(end, first, side="right")]
    return flat, text[first], first, np.minimum(reach, starts[text[first] + 1] - length) - first, names[first]


def _pack(**columns: np.ndarray) -> dict[str, bytes]:
    return {name: np.ascontiguousarray(values).tobytes() for name, values in columns.items()}


def _names_by_part(length: int, parts: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, data, found = batch["key"].to_numpy(np.int64), [as_bytes(t) for t in batch["text"]], []
            for a, b in slices(data):
                _, text, _, _, names = named_pieces(data[a:b], length)
                found.append((text + a, names))
            if not found:
                continue
            text, names = (np.concatenate(x) for x in zip(*found, strict=True))
            part = (names % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((names, text, part))
            text, names, part = text[order], names[order], part[order]
            once = np.append(True, (names[1:] != names[:-1]) | (text[1:] != text[:-1]))[: len(names)]
            text, names, part = text[once], names[once], part[once]
            rows = []
            for p, at in _runs(part):
                docs, counts = np.unique(text[at], return_counts=True)
                rows.append({"part": p, **_pack(docs=keys[docs], counts=counts.astype(np.uint32), names=(names[at] >> np.uint64(32)).astype(np.uint32))})
            if rows:
                yield pd.DataFrame(rows)

    return pack


def _runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    if not len(sorted_values):
        return
    edges = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
    for a, b in zip(edges, np.append(edges[1:], len(sorted_values)), strict=True):
        yield int(sorted_values[a]), slice(int(a), int(b))


def _by_block(docs: np.ndarray, values: np.ndarray, parts: int) -> pd.DataFrame:
    """Values of documents, given in the order of ``docs``, with one row for each block of documents."""
    block = (mix(docs) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((docs, block))
    docs, values, block = docs[order], values[order], block[order]
    rows = [{"block": b, **_pack(docs=docs[at], values=values[at])} for b, at in _runs(block)]
    return pd.DataFrame(rows, columns=["block", "docs", "values"])


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """All values of a block's documents, with one row for each document."""
    docs = np.frombuffer(b"".join(rows["docs"]), np.int64)
    values = np.frombuffer(b"".join(rows["values"]), np.int64).reshape(len(docs), -1)
    order = np.argsort(docs, kind="stable")
    docs, values = docs[order], values[order]
    return pd.DataFrame([{"key": d, "values": values[at].tobytes()} for d, at in _runs(docs)], columns=["key", "values"])


def _shared_names(parts: int):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        """The names in a part that more than one document has. Half a name is kept; a rare mix-up only costs time."""
        docs = np.concatenate([np.repeat(np.frombuffer(d, np.int64), np.frombuffer(c, np.uint32)) for d, c in zip(rows["docs"], rows["counts"], strict=True)])
        names = np.frombuffer(b"".join(rows["names"]), np.uint32)
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        shared = np.zeros(len(names), dtype=bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        return _by_block(docs[shared], names[shared].astype(np.int64) | int(rows["part"].iloc[0]) << 32, parts)

    return find


def _pieces_by_part(length: int, parts: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, data, shared = batch["key"].to_numpy(np.int64), [as_bytes(t) for t in batch["text"]], batch["shared"].to_list()
            found = []
            for a, b in slices(data):
                flat, text, first, strings, names = named_pieces(data[a:b], length)
                short = (names % np.uint64(parts)).astype(np.int64) << 32 | (names >> np.uint64(32)).astype(np.int64)
                known = [np.frombuffer(s, np.int64) for s in shared[a:b]]
                wanted = np.zeros(len(text), dtype=bool)
                for t, at in _runs(text):
                    wanted[at] = np.isin(short[at], known[t])
                starts = np.cumsum([0] + [len(t) + 1 for t in data[a:b]])
                text, first, sizes, short = text[wanted], first[wanted], strings[wanted] + length - 1, short[wanted]
                found.append((text + a, first - starts[text], sizes, short, flat[np.repeat(first, sizes) + _ranges(sizes)]))
            if not found:
                continue
            text, offsets, sizes, short, content = (np.concatenate(x) for x in zip(*found, strict=True))
            begin = np.cumsum(sizes) - sizes
            order = np.argsort(short >> 32, kind="stable")
            rows = []
            for p, run in _runs((short >> 32)[order]):
                at = order[run]
                pieces = content[np.repeat(begin[at], sizes[at]) + _ranges(sizes[at])]
                rows.append({"part": p, **_pack(docs=keys[text[at]], offsets=offsets[at], sizes=sizes[at].astype(np.uint32), names=short[at].astype(np.uint32), content=pieces)})
            if rows:
                yield pd.DataFrame(rows)

    return pack


def _earlier_ranges(length: int, parts: int):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        """Ranges in the pieces of one part that stand in a document with a smaller key."""
        docs, offsets, sizes, names = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("docs", np.int64), ("offsets", np.int64), ("sizes", np.uint32), ("names", np.uint32)))
        sizes, data = sizes.astype(np.int64), b"".join(rows["content"])
        ends = np.cumsum(sizes)
        # Equal pieces of a name need to be sorted only once.
        ids: dict[tuple[int, bytes], int] = {}
        of = np.array([ids.setdefault((n, data[e - s : e]), len(ids)) for n, s, e in zip(names.tolist(), sizes.tolist(), ends.tolist(), strict=True)])
        del data
        owner = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(owner, of, docs)
        owners = _string_owners(list(ids), owner, length)
        # A later copy of a piece goes as a whole. Single strings matter only in the first document that has the piece.
        later = docs > owner[of]
        at = np.flatnonzero(~later)
        counts = np.array([len(owners[i]) for i in of[at]], dtype=np.int64)
        earlier = np.concatenate([owners[i] for i in of[at]]) < np.repeat(docs[at], counts)
        doc, start = np.repeat(docs[at], counts)[earlier], (np.repeat(offsets[at], counts) + _ranges(counts))[earlier]
        doc, start, end = np.append(doc, docs[later]), np.append(start, offsets[later]), np.append(start + length, (offsets + sizes)[later])
        order = np.lexsort((start, doc))
        doc, start, end = doc[order], start[order], end[order]
        # In a document, what starts later never ends earlier.
        first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]))[: len(doc)])
        last = np.append(first[1:], len(doc))[: len(first)] - 1
        return _by_block(doc[first], np.stack((start[first], end[last]), axis=1), parts)

    return find


def _string_owners(pieces: list[tuple[int, bytes]], owner: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, the smallest key that has each of its strings."""
    out = [np.full(len(text) - length + 1, o) for (_, text), o in zip(pieces, owner, strict=True)]
    order = np.argsort([name for name, _ in pieces], kind="stable")
    groups = [order[at] for _, at in _runs(np.array([pieces[i][0] for i in order]))]
    # A name with a single piece has nothing to compare. The others are sorted together, a string for each name.
    groups = sorted((g for g in groups if len(g) > 1), key=lambda g: sum(len(pieces[i][1]) + 1 for i in g))
    at = 0
    while at < len(groups):
        some, size = [], 0
        while at < len(groups) and (not some or size < SORTED_BYTES):
            some.append(groups[at])
            size += sum(len(pieces[i][1]) + 1 for i in groups[at])
            at += 1
        _compare(some, pieces, owner, length, out)
    return out


def _compare(groups: list[np.ndarray], pieces: list[tuple[int, bytes]], owner: np.ndarray, length: int, out: list[np.ndarray]) -> None:
    ids = np.concatenate(groups)
    sizes = np.array([len(pieces[i][1]) + 1 for i in ids])
    # Values are one more than the bytes, so that 0 can close each piece.
    text = np.concatenate([np.append(np.frombuffer(pieces[i][1], np.uint8).astype(np.uint16) + 1, np.uint16(0)) for i in ids])
    ends = np.cumsum([len(g) for g in groups])
    starts = np.concatenate(([0], np.cumsum(sizes)[ends - 1]))
    inside = _ranges(sizes)
    piece = np.repeat(np.arange(len(ids)), sizes)
    whole = inside + length < sizes[piece]
    group = np.repeat(np.arange(len(groups)), np.diff(starts))
    sorted_at = suffix_arrays(text, starts)
    sorted_at = sorted_at[whole[sorted_at]]
    # Neighbours are compared several bytes at a time; the last step may overlap the one before.
    width = min(7, length)
    words = packed_values(text, 9, width)
    equal = np.append(False, group[sorted_at[1:]] == group[sorted_at[:-1]])[: len(sorted_at)]
    same = np.flatnonzero(equal)
    for k in [*range(0, length - width, width), length - width]:
        same = same[words[sorted_at[same - 1] + k] == words[sorted_at[same] + k]]
    equal[:] = False
    equal[same] = True
    first = np.flatnonzero(~equal)
    smallest = np.minimum.reduceat(owner[ids[piece[sorted_at]]], first)
    found = np.zeros(len(text), dtype=np.int64)
    found[sorted_at] = np.repeat(smallest, np.diff(np.append(first, len(sorted_at))))
    for i, begin, n in zip(ids, np.cumsum(sizes) - sizes, sizes, strict=True):
        out[i] = found[begin : begin + n - length]


def merged_spans(packed: list[bytes] | None) -> np.ndarray:
    """Sorted, disjoint ranges from ranges that may overlap or touch."""
    spans = np.concatenate([np.frombuffer(p, np.int64).reshape(-1, 2) for p in packed]) if packed is not None and len(packed) else np.zeros((0, 2), np.int64)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1]) if len(spans) else spans[:, 1]
    new = np.append(True, spans[1:, 0] > reach[:-1])[: len(spans)]
    last = np.append(np.flatnonzero(new)[1:], len(spans)) - 1
    return np.stack((spans[new, 0], reach[last[: new.sum()]]), axis=1)


def find_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Columns ``key``, ``text`` and ``spans``: for each document, the packed byte ranges that stand in an earlier one.

    ``key`` must be a unique whole number without nulls. Null texts count as
    empty. Bytes are those of the text in UTF-8. Use ``merged_spans`` to read ``spans``.
    """
    # The filter is what a join would add; stated here, both joins below read the same shuffled texts.
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, size // PART_BYTES)
    names = docs.mapInPandas(_names_by_part(length, parts), "part long, docs binary, counts binary, names binary")
    by_block, by_document = "block long, docs binary, values binary", "key long, values binary"
    shared = names.groupBy("part").applyInPandas(_shared_names(parts), by_block).groupBy("block").applyInPandas(_by_document, by_document)
    pieces = docs.join(shared.withColumnRenamed("values", "shared"), "key").mapInPandas(_pieces_by_part(length, parts), "part long, docs binary, offsets binary, sizes binary, names binary, content binary")
    spans = pieces.groupBy("part").applyInPandas(_earlier_ranges(length, parts), by_block).groupBy("block").applyInPandas(_by_document, by_document)
    return docs.join(spans.select("key", F.array("values").alias("spans")), "key", "left")


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``docs`` without the text that already stands in an earlier document; other columns stay as they are.

    A character of which any byte is removed goes as a whole. Null texts stay null.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _kept(as_bytes(t), merged_spans(s)).decode("utf-8", "ignore") for t, s in zip(texts, spans, strict=True)], index=texts.index, dtype=object)

    found = find_repeated_text(docs, key, text, length).select(F.col("key").alias("__key"), cut("text", "spans").alias("__text"))
    joined = docs.join(found, F.col(key) == F.col("__key"))
    return joined.select(*[F.col("__text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def _kept(data: bytes, spans: np.ndarray) -> bytes:
    edges = [0, *spans.ravel().tolist(), len(data)]
    return b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])


def document_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in earlier ones, with a checksum of what remains."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, packed in zip(texts, spans, strict=True):
            data, found = as_bytes(text), merged_spans(packed)
            rows.append((len(data), int((found[:, 1] - found[:, 0]).sum()), len(found), hashlib.sha256(_kept(data, found)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = find_repeated_text(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select(F.col("key").alias("doc_id"), digest("text", "spans").alias("d")).select("doc_id", "d.*")

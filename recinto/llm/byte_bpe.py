"""Byte-level BPE encoding and decoding of whole texts.

A text is first cut into slices (words with the blank before them, numbers,
punctuation, blanks), and byte pairs are merged only within a slice. The cuts
are found without a regular expression: a table turns the text's code points
into an array of classes, and whether a slice starts at a position follows from
the classes around it. These transitions either start a slice or carry the
current one on, and such functions compose to a running maximum: it gives the
slice that each code point belongs to.

The ids of a slice are computed once and kept, since words recur. Token lengths
give every token's byte offset, so any run of ids can be decoded by itself.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from recinto.llm.columns import read_table

OTHER, LETTER, NUMBER, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
#: Endings that form a slice with the apostrophe before them.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Slices whose ids a worker keeps; when full, it starts anew.
KEPT_SLICES = 400_000
#: Tokens after which encoded documents are handed on.
BATCH_TOKENS = 1 << 20
RANKS_FILE = "byte_bpe_50k.tiktoken"


@cache
def class_table() -> np.ndarray:
    """The class of every code point, as the tokenizer library's own patterns tell it.

    Unicode tables differ between versions, so Python's can't serve here. With a
    vocabulary of single bytes, the library returns exactly the bytes of what a
    pattern matches.
    """
    table = np.zeros(0x110000, np.uint8)
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    octets = {bytes([b]): b for b in range(256)}
    for kind, pattern in CLASS_PATTERNS.items():
        found = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=octets, special_tokens={}).encode_ordinary(everything)
        table[np.frombuffer(bytes(found).decode().encode("utf-32-le"), "<u4")] = kind
    return table


def slice_starts(text: str) -> np.ndarray:
    """The positions, in code points, at which the slices of ``text`` start."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    n = len(points)
    if n == 0:
        return np.zeros(0, np.int64)
    kind = class_table()[points]
    starts = np.ones(n, bool)
    starts[1:] = kind[1:] != kind[:-1]
    # The last blank before a word leaves the other blanks; a plain space joins the word.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE))
    starts[last] = True
    starts[last[points[last] == 0x20] + 1] = False
    marks = np.flatnonzero(starts & (points == 0x27))
    for ending in CONTRACTIONS:
        at = marks[marks + len(ending) < n]
        for k, letter in enumerate(ending, 1):
            at = at[points[at + k] == ord(letter)]
        starts[at + 1] = False
        after = at + len(ending) + 1
        starts[after[after < n]] = True
    return np.flatnonzero(starts)


def slice_of_each_point(text: str) -> np.ndarray:
    """For every code point of ``text``, where its slice starts.

    A point either starts a slice or carries the current one on. Such transitions
    compose to the later start of the two, so a running maximum applies them all.
    """
    starts = np.zeros(len(text), np.int64)
    at = slice_starts(text)
    starts[at] = at
    return np.maximum.accumulate(starts)


def slice_ends(text: str) -> list[int]:
    """The positions at which the slices of ``text`` end."""
    owner = slice_of_each_point(text)
    return [*(np.flatnonzero(owner[1:] != owner[:-1]) + 1).tolist(), len(text)]


class Codec:
    """Encodes and decodes texts by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], kept_slices: int = KEPT_SLICES):
        # The pattern takes a slice whole: it is only merged, not cut again.
        self._merge = tiktoken.Encoding("slices", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._lengths = np.array([len(t) for t in self._tokens], np.int64)
        self._kept: dict[str, list[int]] = {}
        self._most = kept_slices

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        kept, merge = self._kept, self._merge
        parts, a = [], 0
        for b in slice_ends(text):
            piece = text[a:b]
            ids = kept.get(piece)
            if ids is None:
                if len(kept) >= self._most:
                    kept.clear()
                ids = merge(piece)
                if b - a <= 64:
                    kept[piece] = ids
            parts.append(ids)
            a = b
        return np.fromiter(chain.from_iterable(parts), "<u4")

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token starts in the encoded text, and the text's length last."""
        return np.concatenate(([0], np.cumsum(self._lengths[ids])))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that a run of ids stands for."""
        return b"".join(map(self._tokens.__getitem__, ids))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: a Base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The content of a rank file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


_codecs: dict[str, Codec] = {}


def _codec(content: bytes) -> Codec:
    """The worker's codec for a rank file's content; made once, so later tasks find kept slices."""
    key = hashlib.sha256(content).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(parse_ranks(content))
    return _codecs[key]


def _id_lists(doc_ids: list, ids: list[np.ndarray], offsets: list[np.ndarray]) -> pa.RecordBatch:
    """One batch of encoded documents."""
    ends = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
    columns = [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(ids).view("<i4"))]
    if offsets:
        columns.append(pa.ListArray.from_arrays(ends, np.concatenate(offsets)))
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "offsets"][: len(columns)])


def encode_documents(docs: DataFrame, ranks: bytes, with_offsets: bool = False) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text; on request also ``offsets``, the byte where each token starts.

    NULL texts count as empty and have no ids. Every row of ``docs`` gives one
    row; extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            doc_ids, ids, offsets, size = [], [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                ids.append(codec.encode(text.as_py() or ""))
                if with_offsets:
                    offsets.append(codec.offsets(ids[-1])[:-1])
                size += len(ids[-1])
                if size >= BATCH_TOKENS:
                    yield _id_lists(doc_ids, ids, offsets)
                    doc_ids, ids, offsets, size = [], [], [], 0
            if doc_ids:
                yield _id_lists(doc_ids, ids, offsets)

    schema = "doc_id long, ids array<int>" + ", offsets array<long>" * with_offsets
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, schema)


def digest_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what a round trip of every whole text gives.

    Equal digests on two systems show equal ids without moving them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids.tolist())).hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(digest, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of every document through the 50,000-token byte-level vocabulary."""
    return digest_documents(read_table(spark, tables_dir, "documents"), read_ranks())

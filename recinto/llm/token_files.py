"""Token ids in compact binary files that training jobs read at random.

Every id takes as many bits as the vocabulary needs and no more. Ids are packed in
blocks of equal count; a file's index tells where each block and each document
starts, so any run of ids is found without reading what stands before it and
unpacked by a few array operations.

A file consists of

1. the blocks, each starting at a whole byte, lowest bits first;
2. for each document its doc_id, then for each one where its ids end (counted in ids);
3. for each block the byte where it starts, and the byte where the last one ends;
4. the numbers of documents, blocks and ids, the bits per id and ``MARK``.

All numbers of the index are little-endian 64-bit integers.

Documents are sorted by doc_id over all files. White space never stands inside a
token, so each task encodes the distinct words of its texts and looks the rest up.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recinto.llm.columns import read_table
from recinto.session import stage, work_dir
from recinto.sources.storage import new_file, open_file

BLOCK_IDS = 1 << 16
MARK = int.from_bytes(b"tokenids", "little")
#: Stands for a missing doc_id.
NO_ID = np.iinfo(np.int64).min
#: The id that ends each document.
END_ID = 1
VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose ids a worker keeps; when full, it starts anew.
KEPT_WORDS = 1_000_000
#: Words that are encoded at once, and bytes of text; both bound a task's memory.
WORDS_AT_ONCE, TEXT_BYTES = 1 << 14, 1 << 22
#: Ids that a reader unpacks at once, or those of one longer document.
READ_IDS = 1 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits one after the other, each in ``bits`` bits."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    rows = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    octets = np.zeros((count, 4), np.uint8)
    octets[:, : -(-bits // 8)] = np.packbits(rows, axis=1, bitorder="little")
    return octets.view("<u4").ravel()


class TokenWriter:
    """Writes documents to an open file; :meth:`close` adds the index."""

    def __init__(self, out, bits: int):
        self._out, self._bits = out, bits
        self._waiting = np.zeros(0, np.uint32)
        self._doc_ids: list[np.ndarray] = []
        self._ends: list[np.ndarray] = []
        self._blocks = [0]
        self.n_ids = 0

    def _write_block(self, ids: np.ndarray) -> None:
        packed = pack(ids, self._bits)
        self._out.write(packed)
        self._blocks.append(self._blocks[-1] + len(packed))

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        """Documents and their ids, one after the other; ``ends`` has the place in ``ids`` where each one ends."""
        self._doc_ids.append(doc_ids)
        self._ends.append(ends + self.n_ids)
        self.n_ids += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full = len(ids) - len(ids) % BLOCK_IDS
        for at in range(0, full, BLOCK_IDS):
            self._write_block(ids[at : at + BLOCK_IDS])
        self._waiting = ids[full:]

    def close(self) -> None:
        if len(self._waiting):
            self._write_block(self._waiting)
        n_docs = sum(map(len, self._doc_ids))
        numbers = [*self._doc_ids, *self._ends, self._blocks, [n_docs, len(self._blocks) - 1, self.n_ids, self._bits, MARK]]
        for part in numbers:
            self._out.write(np.asarray(part, "<i8").tobytes())


class TokenFile:
    """An open file of packed ids: ``doc_ids``, ``ends`` (one for each document) and any run of ids."""

    def __init__(self, file):
        self._file = file
        size = file.size()
        n_docs, n_blocks, self.n_ids, self._bits, mark = self._numbers(size - 40, 5)
        if mark != MARK:
            raise ValueError("not a file of token ids")
        index = self._numbers(size - 40 - 8 * (2 * n_docs + n_blocks + 1), 2 * n_docs + n_blocks + 1)
        self.doc_ids, self.ends, self._blocks = np.split(index, [n_docs, 2 * n_docs])

    def _numbers(self, at: int, count: int) -> np.ndarray:
        self._file.seek(at)
        return np.frombuffer(self._file.read(8 * count), "<i8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only their blocks are read."""
        parts = [np.zeros(0, np.uint32)]
        for block in range(start // BLOCK_IDS, -(-stop // BLOCK_IDS)):
            first = block * BLOCK_IDS
            self._file.seek(int(self._blocks[block]))
            data = self._file.read(int(self._blocks[block + 1] - self._blocks[block]))
            found = unpack(data, min(BLOCK_IDS, self.n_ids - first), self._bits)
            parts.append(found[max(start - first, 0) : stop - first])
        return np.concatenate(parts)

    def document(self, place: int) -> np.ndarray:
        """The ids of the document at a place of the index."""
        return self.ids(int(self.ends[place - 1]) if place else 0, int(self.ends[place]))


class WordEncoder:
    """Encodes batches of texts with a tokenizer whose tokens never hold white space."""

    def __init__(self, vocabulary: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core already
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self.bits = max(self._tokenizer.get_vocab_size() - 1, end_id).bit_length()
        self._end_id = end_id
        self._forget()

    def _forget(self) -> None:
        """Know no words but number 0, which stands for the end of a text."""
        self._numbers: dict[str, int] = {}
        self._ids, self._stops = np.array([self._end_id], np.uint32), np.array([0, 1])

    def _numbered(self, words: list[str]) -> np.ndarray:
        """The number of each word; new ones are encoded."""
        if len(self._numbers) + len(words) > KEPT_WORDS:
            self._forget()
        new = [w for w in words if w not in self._numbers]
        self._numbers.update(zip(new, range(len(self._stops) - 1, len(self._stops) - 1 + len(new))))
        ids, lengths = [self._ids], []
        for at in range(0, len(new), WORDS_AT_ONCE):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(new[at : at + WORDS_AT_ONCE], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            lengths += map(len, found)
        self._ids = np.concatenate(ids)
        self._stops = np.append(self._stops, self._stops[-1] + np.cumsum(lengths, dtype=np.int64))
        return np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, each text closed by the end id, and where each text ends."""
        # A word and the mark after it never share a token; apart, they are fewer distinct ones.
        texts = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([A-Za-z0-9])([.,;:!?])", r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        order = self._numbered(words.dictionary.to_pylist())[words.indices.to_numpy()]
        last_words = np.cumsum(pc.list_value_length(split).to_numpy())
        order = np.insert(order, last_words, 0)
        starts, lengths = self._stops[order], self._stops[order + 1] - self._stops[order]
        stops = np.cumsum(lengths)
        ids = self._ids[np.repeat(starts - stops + lengths, lengths) + np.arange(lengths.sum())]
        return ids, stops[last_words + np.arange(len(texts))]


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in portions of about ``TEXT_BYTES``, at least one text."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


_encoders: dict[tuple[str, int], WordEncoder] = {}


def _encoder(vocabulary: str, end_id: int) -> WordEncoder:
    """The worker's encoder for a vocabulary; made once, so later tasks find kept words."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest(), end_id
    if key not in _encoders:
        _encoders[key] = WordEncoder(vocabulary, end_id)
    return _encoders[key]


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """The content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """(part, path, start, n_docs, n_ids): files of all documents' ids in ``folder``, in the order of doc_id.

    ``start`` counts the ids in all files before. Rows without doc_id come first, rows
    that share one are in the order of their texts. NULL texts count as empty: they
    have just the end id. An empty table gives no files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portions = chain.from_iterable(map(_portions, batches))
        first = next(portions, None)
        if first is None:
            return
        encoder, part, n_docs = _encoder(shared.value, end_id), TaskContext.get().partitionId(), 0
        path = f"{folder}/part-{part:06d}.ids"
        with new_file(path) as out:
            writer = TokenWriter(out, encoder.bits)
            while first is not None:
                ids, ends = encoder.encode(first.column("text"))
                writer.add(pc.fill_null(first.column("doc_id"), NO_ID).to_numpy(), ids, ends)
                n_docs += first.num_rows
                first = next(portions, None)
            writer.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": n_docs, "n_ids": writer.n_ids}])

    # Ranges of doc_id alone, so that Spark samples ids and no texts to find them.
    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(F.asc_nulls_first("doc_id"))
    ordered = ranged.sortWithinPartitions(F.asc_nulls_first("doc_id"), "text")
    files = stage(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-files")
    # One row for each file, so a single window partition is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("part", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_docs", "n_ids")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): every document of the files, in files of (path, start).

    ``start`` counts the ids of all documents before; the checksum covers the
    document's ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with open_file(path) as file:
                    tokens, at = TokenFile(file), 0
                    starts = np.append(0, tokens.ends[:-1])
                    while at < len(starts):
                        stop = max(at + 1, int(np.searchsorted(tokens.ends, starts[at] + READ_IDS, "right")))
                        ids = memoryview(tokens.ids(int(starts[at]), int(tokens.ends[stop - 1])).astype("<u4")).cast("B")
                        cuts = (4 * (np.append(starts[at:stop], tokens.ends[stop - 1]) - starts[at])).tolist()
                        doc_ids = tokens.doc_ids[at:stop]
                        columns = [
                            pa.array(doc_ids, mask=doc_ids == NO_ID),
                            pa.array(starts[at:stop] + start),
                            pa.array(tokens.ends[at:stop] - starts[at:stop]),
                            pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
                        at = stop

    # The table of files is tiny but each one is much work: without a count, Spark would read all in one task.
    spread = files.select("path", "start").coalesce(1).repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in newly written files of token ids."""
    folder = work_dir(spark, "token-ids")
    return read_token_files(write_token_files(read_table(spark, tables_dir, "documents"), read_vocabulary(), folder))

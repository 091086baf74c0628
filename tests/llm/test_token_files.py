"""Packed token files: exact round trips, and ids as the tokenizer library gives them for whole texts."""

from __future__ import annotations

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recinto.llm import token_files
from tests.llm.helpers import SCHEMA, odd_rows


@pytest.fixture(scope="module")
def vocabulary():
    return token_files.read_vocabulary()


def test_packing_restores_ids_of_every_width():
    for bits in range(1, 33):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-1001 * bits // 8) and (token_files.unpack(packed, 1001, bits) == ids).all()


def test_any_run_of_ids_can_be_read(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 1 << 17, n) for n in (0, 5, 700, 64, 0, 3, 64, 128)]
    out = io.BytesIO()
    writer = token_files.TokenWriter(out, 17)
    for some in (docs[:3], docs[3:4], docs[4:]):
        writer.add(np.arange(len(some)), np.concatenate(some), np.cumsum([len(d) for d in some]))
    writer.close()
    file = token_files.TokenFile(pa.BufferReader(out.getvalue()))
    assert all((file.document(i) == d).all() for i, d in enumerate(docs))
    everything = np.concatenate(docs)
    for start, stop in rng.integers(0, len(everything), (200, 2)):
        assert (file.ids(start, stop) == everything[start:stop]).all()


def test_words_encode_like_whole_texts(vocabulary):
    encoder, library = token_files.WordEncoder(vocabulary, 1), Tokenizer.from_str(vocabulary)
    pieces = [*"aA1é' \n\t\x0b ,.!strevmldßσΣİ中²", "'s", "'re", "  ", "\x1c", "\x85", "\xa0", "́", " ", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(20_000)]
    ids, ends = encoder.encode(pa.array(texts))
    want = [[*e.ids, 1] for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == want


def test_files_hold_all_documents_in_order(spark, vocabulary, tmp_path):
    rows = odd_rows()
    files = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), vocabulary, str(tmp_path))
    got = [tuple(r) for r in token_files.read_token_files(files).orderBy("start").collect()]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    library, start, want = Tokenizer.from_str(vocabulary), 0, []
    for row in rows:
        ids = [*library.encode(row[1] or "", add_special_tokens=False).ids, 1]
        want.append((row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_an_empty_table_gives_no_files(spark, vocabulary, tmp_path):
    files = token_files.write_token_files(spark.createDataFrame([], SCHEMA), vocabulary, str(tmp_path))
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0 and not list(tmp_path.iterdir())

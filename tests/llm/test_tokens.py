"""Token files: exact round trip, random access and the piecewise encoder."""

from __future__ import annotations

import io
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from remitlake.llm import tokens


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def fresh(definition) -> Tokenizer:
    """The tokenizer as its library loads it."""
    return Tokenizer.from_str(definition)


def test_documents_come_back_in_order(spark, tmp_path, prose, definition, fresh):
    rows = [(k * 31 % 97, " ".join(prose(k, k))) for k in range(97)]
    rows += [(5, "again"), (5, "again"), (None, None), (200, ""), (201, "#" * 100_000), (202, " ".join(prose(7, 90_000))),
             (203, "one <|endoftext|>two"), (204, "after")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(5)
    files = tokens.write_tokens(docs, f"file://{tmp_path}/ids", definition, 2)
    found = sorted((tuple(r) for r in tokens.read_digests(spark, files).collect()), key=lambda r: r[1])
    encode, at, wanted = fresh, 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        wanted.append((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert found == wanted


def test_any_range_can_be_read():
    stream = pa.BufferOutputStream()
    writer = tokens.Writer(stream)
    parts = [np.arange(n, dtype=np.uint32) * 70_001 for n in (0, 1, 65_535, 200_000, 3)]
    for k, part in enumerate(parts):
        writer.add(k, part)
    writer.close()
    data, every = stream.getvalue(), np.concatenate(parts)
    reader = tokens.Reader(pa.BufferReader(data))
    for start, stop in ((0, 0), (0, 1), (65_535, 65_538), (1000, len(every)), (len(every) - 1, len(every))):
        assert np.array_equal(np.concatenate([np.zeros(0, np.uint32), *reader.ids(start, stop)]), every[start:stop])
    with pytest.raises(ValueError):
        tokens.Reader(pa.PythonFile(io.BytesIO(data.to_pybytes()[:-1]), "r"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(["  ", " ", "\n", "'s", "n't", "²", "\x1c", " ", "_", ".", "<|endoftext|>"]), st.text(max_size=4))))
def test_pieces_encode_like_whole_texts(definition, fresh, parts):
    text = "".join(parts)
    assert tokens.encoder(definition)(text).tolist() == fresh.encode(text, add_special_tokens=False).ids


def test_new_words_go_straight_to_the_merges(definition, fresh):
    """Splitting a word again takes longer than merging it; only other pieces need it."""
    split = []

    class Watched:
        def encode_batch_fast(self, texts, **how):
            split.extend(texts)
            return fresh.encode_batch_fast(texts, **how)

    encode, text = tokens.Encoder(definition), "Größe élan слово wordish\nnew lines 12ab don't ǃkung ñandú"
    encode.tokenizer = Watched()
    assert encode(text).tolist() == fresh.encode(text, add_special_tokens=False).ids
    assert sorted(split) == ["\nnew", " 12ab", "'t"]


def test_end_mark_in_a_text_is_one_id(definition):
    assert tokens.encoder(definition)("<|endoftext|>").tolist() == [50256]


def test_empty_table(spark, tmp_path, definition):
    files = tokens.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"file://{tmp_path}/none", definition, 2)
    assert tokens.read_digests(spark, files).count() == 0

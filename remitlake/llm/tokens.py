"""Token ids in files of compressed byte planes.

Ids are cut into blocks of fixed size.  A block is transposed: the lowest bytes
of all its ids come first, then the next bytes, and so on; each such plane is
compressed by itself.  Planes of high bytes are nearly constant and shrink to
almost nothing.

File layout, all numbers little-endian::

    planes of block 0, planes of block 1, ...
    zstandard-compressed index: int64 n_blocks, n_docs;
        per block int64 place and int64 length of each of its 4 planes;
        per document int64 id, int64 number of ids, uint8 whether the id is null
    int64 length of the index, 8 bytes b"IDPLANES"

Any range of ids can be read through the index without touching other blocks.
"""

from __future__ import annotations

import codecs
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
PLANES = 4
CACHED_PIECES = 150_000
CACHED_CHARS = 64  # longer pieces are rare and not kept
# White space of the tokenizer's split pattern.  It never joins a character with white
# space behind it, nor a letter or digit with a mark behind it, so texts can be cut there
# and equal pieces encoded once.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(rf"[{SPACE}]*(?:[^\W_]+|(?:_|[^\w{SPACE}])+[^\W_]*)|[{SPACE}]+")
# Latin and Cyrillic words.  Byte-level BPE never splits them before it merges their bytes.
WORD = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481]+")
# Byte-level BPE writes visible Latin-1 characters as they are and other bytes as those from U+0100.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_REST = iter(range(0x100, 0x200))
BYTE_NAMES = "".join(chr(byte if byte in VISIBLE else next(_REST)) for byte in range(0x100))


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen.

    For tokenizers that split like byte-level BPE.  A text that holds the string of an
    added token, such as an end mark, is encoded as a whole: pieces would cut it apart.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.bytewise = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        text = text or ""
        if any(token in text for token in self.added):
            return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        pieces = PIECE.findall(text)
        if len(self.known) > CACHED_PIECES:  # what isn't met again until the next time is forgotten
            self.known, self.older = {}, self.known
        new = []
        for piece in set(pieces).difference(self.known):
            if piece in self.older:
                self.known[piece] = self.older[piece]
            else:
                new.append(piece)
        self._learn(new)
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.uint32)
        for piece in new:
            if len(piece) > CACHED_CHARS:
                del self.known[piece]
        return ids

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces.

        Nearly all are words.  Those go straight to the merges, since splitting them again costs more than merging.
        """
        words = [piece for piece in pieces if WORD.fullmatch(piece)] if self.bytewise else []
        named = codecs.charmap_decode("\n".join(words).encode(), "strict", BYTE_NAMES)[0].split(BYTE_NAMES[ord("\n")])
        merge = self.model.tokenize
        for word, name in zip(words, named):
            self.known[word] = array("I", [token.id for token in merge(name)]).tobytes()
        others = [piece for piece in pieces if piece not in self.known]
        for piece, code in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = array("I", code.ids).tobytes()


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The process's encoder; tasks that run in one Python worker share what it has seen."""
    return Encoder(definition)


class Writer:
    """Writes one file; documents are added in order."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.waiting, self.n_waiting = stream, [], 0
        self.blocks: list[int] = []
        self.docs: list[tuple[int | None, int]] = []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ready = np.concatenate(self.waiting)
            whole = len(ready) // BLOCK_IDS * BLOCK_IDS
            for start in range(0, whole, BLOCK_IDS):
                self._block(ready[start:start + BLOCK_IDS])
            self.waiting, self.n_waiting = [ready[whole:].copy()], len(ready) - whole

    def _block(self, ids: np.ndarray) -> None:
        for plane in np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T):
            packed = self.compressor.compress(plane.tobytes())
            self.blocks += [self.stream.tell(), len(packed)]
            self.stream.write(packed)

    def close(self) -> None:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        index = np.array([len(self.blocks) // (2 * PLANES), len(self.docs), *self.blocks,
                          *(doc or 0 for doc, _ in self.docs), *(n for _, n in self.docs)], "<i8").tobytes()
        index = self.compressor.compress(index + bytes(doc is None for doc, _ in self.docs))
        self.stream.write(index + np.array([len(index)], "<i8").tobytes() + MAGIC)


class Reader:
    """Random access to the ids of one file."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        file.seek(file.size() - 16)
        tail = file.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file, or cut off")
        length = int(np.frombuffer(tail[:8], "<i8")[0])
        file.seek(file.size() - 16 - length)
        index = zstandard.decompress(file.read(length))
        n_blocks, n_docs = np.frombuffer(index, "<i8", 2)
        numbers = np.frombuffer(index, "<i8", 2 + 2 * PLANES * n_blocks + 2 * n_docs)[2:]
        self.planes = numbers[:2 * PLANES * n_blocks].reshape(n_blocks, PLANES, 2)
        doc_ids, self.sizes = numbers[2 * PLANES * n_blocks:].reshape(2, n_docs)
        missing = np.frombuffer(index[len(index) - n_docs:], np.uint8)
        self.doc_ids = [None if gone else int(doc) for doc, gone in zip(doc_ids, missing)]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.cached: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint32))

    def block(self, k: int) -> np.ndarray:
        if self.cached[0] != k:
            planes = []
            for place, length in self.planes[k]:
                self.file.seek(place)
                planes.append(np.frombuffer(zstandard.decompress(self.file.read(length)), np.uint8))
            self.cached = k, np.ascontiguousarray(np.array(planes).T).view("<u4").ravel()
        return self.cached[1]

    def ids(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to ``stop``, block by block."""
        while start < stop:
            k, at = divmod(start, BLOCK_IDS)
            part = self.block(k)[at:at + stop - start]
            yield part
            start += len(part)


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files below ``path`` in ascending ``doc_id`` order.

    ``definition`` is the tokenizer's JSON text; ``end_id`` closes each document.
    A null text is empty, a null id comes first, and rows that repeat an id stand
    side by side in the order of their texts.  Each task writes a file under a
    name of its own and reports it when complete; files of lost attempts are
    never reported.  Returns one row per file, in order: ``path`` and ``start``,
    the ids in all files before it.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, writer, encode = None, None, None
        system, folder = pyarrow.fs.FileSystem.from_uri(path)
        name = f"{uuid.uuid4().hex}.ids"
        for batch in batches:
            if batch.num_rows and writer is None:
                encode = encoder(shipped.value)
                system.create_dir(folder)
                writer = Writer(system.open_output_stream(f"{folder}/{name}"))
                first = batch["doc_id"][0].as_py()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                writer.add(doc_id, np.append(encode(text.as_py()), np.uint32(end_id)))
        if writer is not None:
            writer.close()
            writer.stream.close()
            total = sum(n for _, n in writer.docs)
            yield pa.RecordBatch.from_pydict({"path": [f"{path}/{name}"], "first": pa.array([first], pa.int64()), "n": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "path string, first bigint, n bigint").collect()
    files.sort(key=lambda f: (f["first"] is not None, f["first"] or 0))
    starts = np.concatenate([[0], np.cumsum([f["n"] for f in files], dtype=np.int64)])
    return spark.createDataFrame([(f["path"], int(at)) for f, at in zip(files, starts)], "path string, start bigint")


def read_digests(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read token files back: per document ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, inner = pyarrow.fs.FileSystem.from_uri(path)
                with system.open_input_file(inner) as file:
                    reader, sums = Reader(file), []
                    for at, size in zip(reader.starts, reader.sizes):
                        crc = 0
                        for part in reader.ids(int(at), int(at + size)):
                            crc = zlib.crc32(part.tobytes(), crc)
                        sums.append(crc)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(reader.doc_ids, pa.int64()), pa.array(reader.starts[:-1] + start, pa.int64()),
                         pa.array(reader.sizes, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, files.count())
    return files.repartition(tasks).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")

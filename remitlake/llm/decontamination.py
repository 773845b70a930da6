"""Finding benchmark items inside documents by SimHash windows.

Every benchmark item has a 64-bit SimHash of its words.  A document is read in
windows as long as the items; one shorter than an item is a single window.  The fingerprints of windows and items are cut into
``RADIUS + 1`` blocks: two fingerprints within the radius agree on one block at
least, so looking up every block finds all of them.  Each candidate is verified
by the weighted similarity of its five-word shingles to the item's, a shingle
weighing as much as it occurs often.

Edits can move a fingerprint by more than any radius that still selects.  So a
window is also verified, whatever its distance, if it has as many of an item's
shingles as the least similarity takes.  Nothing similar enough is lost.

A window that shares no shingle with any item has similarity 0 whatever its
fingerprint, so only windows around shared shingles are fingerprinted, in the
lengths of the items that have those shingles.

The benchmark is read in blocks of bounded size, each compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from remitlake.llm.wordhash import SHINGLE_BASE, U64, hash_words, mix, text_slices

SHINGLE = 5
RADIUS = 15
MIN_SIMILARITY = 0.75
BLOCK_CHARS = 8_000_000
FOUND = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, distance int, similarity double"


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    value = np.zeros(max(0, len(words) - size + 1), U64)
    for k in range(size):
        value = value * SHINGLE_BASE + words[k:k + len(value)]
    return mix(value + U64(size))


def fingerprints(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the window of ``size`` words at each start: the majority of its words' bits."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    counts = np.zeros((len(words) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=counts[1:])
    return np.packbits(2 * (counts[starts + size] - counts[starts]) > size, axis=1).view(U64).ravel()


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle lists."""
    shingles, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a = np.bincount(at[:len(left)], minlength=len(shingles))
    b = np.bincount(at[len(left):], minlength=len(shingles))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class Items:
    """One block of benchmark items with its shingle table and its fingerprint index."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = [hash_words(*next(text_slices(pa.array([t])))[2:])[0] for t in texts]
        kept = [k for k, w in enumerate(words) if len(w)]
        self.ids = [ids[k] for k in kept]
        self.lengths = np.array([len(words[k]) for k in kept], np.int64)
        self.sizes = np.minimum(self.lengths, SHINGLE)
        self.shingles = [grams(words[k], int(n)) for k, n in zip(kept, self.sizes)]
        owner = np.repeat(np.arange(len(kept)), [len(s) for s in self.shingles])
        every = np.concatenate([*self.shingles, np.zeros(0, U64)])
        order = np.argsort(every, kind="stable")
        self.table, self.owner = every[order], owner[order]
        self.prints = np.array([fingerprints(words[k], np.array([0]), len(words[k]))[0] for k in kept], U64)
        keys = self._keys(self.prints, self.lengths).ravel()
        order = np.argsort(keys, kind="stable")
        self.keys, self.keyed = keys[order], order // (RADIUS + 1)

    @staticmethod
    def _keys(prints: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One key per block of each fingerprint: window length, block number, block."""
        width = 64 // (RADIUS + 1)
        number = np.arange(RADIUS + 1, dtype=U64)
        blocks = (prints[:, None] >> (number * U64(width))) & U64((1 << width) - 1)
        return (lengths.astype(U64)[:, None] << U64(24)) | (number << U64(16)) | blocks

    def near(self, prints: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
        """Window, item and distance of all pairs of that length within the radius."""
        keys = self._keys(prints, np.full(len(prints), size))
        low, high = np.searchsorted(self.keys, keys.ravel(), "left"), np.searchsorted(self.keys, keys.ravel(), "right")
        counts = high - low
        window = np.repeat(np.arange(len(counts)) // (RADIUS + 1), counts)
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        pairs = np.unique(np.stack([window, self.keyed[places]]), axis=1)
        distance = np.bitwise_count(prints[pairs[0]] ^ self.prints[pairs[1]])
        close = distance <= RADIUS
        return zip(pairs[0][close].tolist(), pairs[1][close].tolist(), distance[close].tolist())

    def hits(self, words: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Shingle size and the places where a shingle of that size belongs to an item."""
        found = []
        for size in np.unique(self.sizes).tolist():
            here = grams(words, size)
            at = np.minimum(np.searchsorted(self.table, here), len(self.table) - 1)
            found.append((size, np.flatnonzero(self.table[at] == here)))
        return found

    def sharing(self, item: int, places: np.ndarray, starts: np.ndarray, n_shingles: int) -> np.ndarray:
        """Which windows of ``n_shingles`` have enough of the item's shingles, given their places, to be similar."""
        inside = np.searchsorted(places, starts + n_shingles) - np.searchsorted(places, starts)
        return np.flatnonzero(inside * (1 + MIN_SIMILARITY) >= MIN_SIMILARITY * (n_shingles + len(self.shingles[item])))

    def search(self, words: np.ndarray, hits: list[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        """The best window of each item that the text holds."""
        best: dict[int, tuple] = {}
        for size, places in hits:
            here = grams(words, size)
            low, high = np.searchsorted(self.table, here[places], "left"), np.searchsorted(self.table, here[places], "right")
            owner = np.concatenate([self.owner[a:b] for a, b in zip(low.tolist(), high.tolist())])
            order = np.argsort(owner, kind="stable")
            owners, first = np.unique(owner[order], return_index=True)
            shared = dict(zip(owners.tolist(), np.split(np.repeat(places, high - low)[order], first[1:])))
            for length in np.unique(self.lengths[owners]).tolist():
                span = min(length, len(words))
                reach = np.zeros(len(words) + 2, np.int64)  # windows that hold a hit
                np.add.at(reach, np.maximum(places - (span - size), 0), 1)
                np.add.at(reach, places + 1, -1)
                starts = np.flatnonzero(np.cumsum(reach)[:len(words) - span + 1] > 0)
                prints = fingerprints(words, starts, span)
                pairs = {(window, item) for window, item, _ in self.near(prints, length)}
                for item in owners[self.lengths[owners] == length].tolist():
                    pairs.update((window, item) for window in self.sharing(
                        item, np.unique(shared[item]), starts, span - size + 1).tolist())
                for window, item in pairs:
                    start = int(starts[window])
                    alike = similarity(here[start:start + span - size + 1], self.shingles[item])
                    if alike >= MIN_SIMILARITY and (-alike, start) < best.get(item, (1,))[:2]:
                        best[item] = (-alike, start, span, int(np.bitwise_count(prints[window] ^ self.prints[item])))
        for item, (alike, start, length, distance) in best.items():
            yield self.ids[item], start, length, distance, -alike


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    ids, texts, held = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"])
        if held > BLOCK_CHARS:
            yield Items(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield Items(ids, texts)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns the most similar window, the
    earliest of equals: ``first_word`` (from 0), ``n_words``, the fingerprints'
    ``distance`` and the ``similarity`` (0.75 or more).  An item of fewer than
    five words is one shingle.  Texts and items that are null or have no words
    match nothing.  Repeated documents and items give repeated rows.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], FOUND)
    for items in _blocks(benchmark):
        if items.ids:
            shipped = spark.sparkContext.broadcast(items)

            def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield _search_batch(batch, shipped.value)

            found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, FOUND))
    return found


def _search_batch(batch: pa.RecordBatch, items: Items) -> pa.RecordBatch:
    rows = []
    for start, _, data, offsets in text_slices(batch.column("text")):
        words, first = hash_words(data, offsets)
        hits = items.hits(words)
        places = np.unique(np.concatenate([at for _, at in hits]))
        for text in np.unique(np.searchsorted(first, places, "right") - 1).tolist():
            a, b = int(first[text]), int(first[text + 1])
            own = [(size, at[(at >= a) & (at + size <= b)] - a) for size, at in hits]
            doc_id = batch.column("doc_id")[start + text].as_py()
            rows += [(doc_id, *match) for match in items.search(words[a:b], [x for x in own if len(x[1])])]
    columns = list(zip(*rows)) or [[]] * 6
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64()]
    names = ["doc_id", "item_id", "first_word", "n_words", "distance", "similarity"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

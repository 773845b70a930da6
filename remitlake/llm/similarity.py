"""Exact Jaccard self-join of word-shingle sets, reduced to connected groups.

A document's set is its distinct five-word shingles.  Two sets link when their
Jaccard similarity is at least 75 %.  The join uses relations between sets to
leave out work without losing a link:

* *Equal sets* are one set: copies share a fingerprint and are joined once.
* *Index skipping by position.*  All sets are ordered alike, rare shingles first.
  Linked sets share a shingle within their first quarter, so only that part is
  indexed.  The place of a shared shingle bounds what two sets can still have in
  common; lists, and pairs in a list, that cannot reach the threshold are skipped.
* *Answers from a similar set.*  Every set is first compared with the most central
  set of its lists.  A set that links to it takes over its group as its own
  answer; only pairs that these answers leave open are compared afterwards.

How rare a shingle is comes from a table of counters of fixed size, filled from
the whole corpus.  It orders shingles only, so its collisions cost time, never
links.  Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.components import components
from remitlake.llm.staging import staged
from remitlake.llm.wordhash import hash_words, mix, shingle_hashes, text_slices

SHINGLE = 5
PERCENT = 75
COUNTER_BITS = 24
PARTS = 64
MEMBER_BITS = 20
POSTINGS_HELD = 100_000  # rows that a task gathers before it passes them on

DOCUMENTS = "doc_id bigint, n_shingles bigint, set_id bigint"


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of every text."""
    for start, stop, data, offsets in text_slices(column):
        hashes, owner = shingle_hashes(*hash_words(data, offsets), SHINGLE)
        bounds = np.searchsorted(owner, np.arange(stop - start + 1))
        for row in range(stop - start):
            yield np.unique(hashes[bounds[row]:bounds[row + 1]])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _set_id(shingles: np.ndarray) -> int | None:
    return int(mix(mix(shingles).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None


def _counted(docs: DataFrame) -> DataFrame:
    """Size and fingerprint of each document's set, and every task's counts of its shingles.

    Rows with ``part`` null describe documents; the others hold one of 64
    compressed parts of a task's counters.
    """
    size = (1 << COUNTER_BITS) // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            sizes, prints = [], []
            for shingles in _sets(batch.column("text")):
                sizes.append(len(shingles))
                prints.append(_set_id(shingles))
                np.add.at(counters, _counter(shingles), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                 pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())],
                ["doc_id", "n_shingles", "set_id", "part", "counts"])
        packed = [zstandard.compress(counters[k * size:(k + 1) * size].tobytes(), 1) for k in range(PARTS)]
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(PARTS, pa.int64())] * 3, pa.array(range(PARTS), pa.int32()), pa.array(packed, pa.binary())],
            ["doc_id", "n_shingles", "set_id", "part", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, f"{DOCUMENTS}, part int, counts binary")


def _ranks(counted: DataFrame) -> np.ndarray:
    """Rank of each counter's shingles by how often they occur in the corpus, as one byte.

    Each part of the counters is summed by one task as a stream.
    """
    size = (1 << COUNTER_BITS) // PARTS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counts")):
                sums.setdefault(part, np.zeros(size, np.uint64))
                sums[part] += np.frombuffer(zstandard.decompress(packed.as_py()), np.uint32)
        ranks = [np.minimum(4 * np.log2(total + 1.0), 255).astype(np.uint8).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(ranks, pa.binary())], ["part", "ranks"])

    parts = dict(counted.where("part is not null").select("part", "counts").repartition(PARTS, "part")
                 .mapInArrow(add, "part int, ranks binary").collect())
    return np.frombuffer(b"".join(bytes(parts.get(k, bytes(size))) for k in range(PARTS)), np.uint8)


def _postings(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """The first quarter of each set in the common order, one row per shingle.

    ``place`` counts from 0; ``last`` tells where in the common order the set's
    first quarter ends.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def rows_of(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        shingles, sets, places, last = (np.concatenate(c) for c in zip(*parts))
        return pa.RecordBatch.from_arrays(
            [pa.array(shingles), pa.array(sets), pa.array(places, pa.int32()), pa.array(last, pa.int32())],
            ["shingle", "set_id", "place", "last"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for shingles in _sets(batch.column("text")):
                if n := len(shingles):
                    rank = shipped.value[_counter(shingles)]
                    order = np.argsort(rank, kind="stable")[:n - -(-PERCENT * n // 100) + 1]
                    last = int(rank[order[-1]]) << 23 | int(shingles[order[-1]]) >> 41
                    parts.append([shingles[order].view(np.int64), np.full(len(order), _set_id(shingles)), np.arange(len(order)),
                                  np.full(len(order), last)])
                    held += len(order)
                if held > POSTINGS_HELD:
                    yield rows_of(parts)
                    parts, held = [], 0
        if parts:
            yield rows_of(parts)

    return docs.select("text").mapInArrow(index, "shingle bigint, set_id bigint, place int, last int")


def _among(members: DataFrame) -> Column:
    """A cheap test that every ``doc_id`` of ``members`` passes, and few others while they are few.

    A bitmap of fixed size; it keeps most texts from being shuffled to the exact join.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MEMBER_BITS))
    rows = members.groupBy((place / 8).cast("int").alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), (place % 8).cast("int"))).alias("bits")).collect()
    bitmap = bytearray(1 << (MEMBER_BITS - 3))
    for row in rows:
        bitmap[row["byte"]] = row["bits"]
    byte = F.conv(F.hex(F.substring(F.lit(bytes(bitmap)), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(F.lit(1)) == 1


def _shared(postings: DataFrame) -> DataFrame:
    """Postings (``shingle``, ``set_id``, ...) of shingles that at least two sets list, once each.

    Rows arrive sorted, so each is compared with its neighbours as they stream by;
    a list of any length needs the memory of one batch.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, None  # the last row so far, not yet judged, and the shingle in front of it
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            shingle, owner = table["shingle"].to_numpy(), table["set_id"].to_numpy()
            first = np.ones(len(shingle), bool)
            first[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
            table, shingle = table.filter(pa.array(first)), shingle[first]
            same = np.zeros(len(shingle) + 1, bool)
            same[1:-1] = shingle[1:] == shingle[:-1]
            same[0] = before is not None and shingle[0] == before
            yield from table.slice(0, len(shingle) - 1).filter(pa.array((same[:-1] | same[1:])[:-1])).to_batches()
            if len(shingle) > 1:
                before = shingle[-2]
            held = table.slice(len(shingle) - 1).combine_chunks().to_batches()[0]
        if held is not None and before is not None and held["shingle"][0].as_py() == before:
            yield held

    return postings.repartition("shingle").sortWithinPartitions("shingle", "set_id").mapInArrow(keep, postings.schema)


def _may_link(left: str, right: str) -> Column:
    """Whether two sets that meet in a list can reach the threshold, if they first meet there.

    Shingles in front of the first common one aren't shared.  Nor are those that
    nobody else lists, for the set whose first quarter ends earlier: whatever it
    has in common with the other set up to there, the other set lists too.
    """
    def least_of(side: str) -> Column:
        return F.col(f"{side}.n") - F.col(f"{side}.place")

    def listed_of(side: str) -> Column:
        return F.col(f"{side}.n") - F.col(f"{side}.alone")

    a, b = F.col(f"{left}.last"), F.col(f"{right}.last")
    shared = F.when(a < b, listed_of(left)).when(a > b, listed_of(right)).otherwise(F.greatest(listed_of(left), listed_of(right)))
    return ((100 + PERCENT) * F.least(least_of(left), least_of(right), shared) >= PERCENT * (F.col(f"{left}.n") + F.col(f"{right}.n")))


def _with_alone(lists: DataFrame) -> DataFrame:
    """Add how many shingles of its first quarter a set shares with no other: ``alone``."""
    listed = lists.groupBy("set_id").agg(F.count("*").alias("listed"))
    return lists.join(listed, "set_id").withColumn(
        "alone", (F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - F.col("listed")).cast("int")).drop("listed")


def _possible(lists: DataFrame) -> DataFrame:
    """The postings of sets that have a possible partner, without shingles that only one of them has."""
    rows = _with_alone(lists)
    partner = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.set_id") != F.col("y.set_id")) & _may_link("x", "y")
    alive = rows.alias("x").join(rows.alias("y"), partner, "left_semi").select("set_id").distinct()
    kept = staged(lists.join(alive, "set_id", "left_semi"), "lists")
    shared = kept.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1").select("shingle")
    return _with_alone(kept.join(shared, "shingle", "left_semi"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets reach the threshold."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .where((100 + PERCENT) * common >= PERCENT * (F.size("of_a") + F.size("of_b"))).select("a", "b"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id``.

    ``docs`` has ``doc_id`` (bigint) and ``text``.  ``component_id`` is the
    smallest id that can be reached over links, the document's own included.  A
    text with fewer than five words has its whole word sequence as its only
    shingle; a null text or one without words has an empty set and links with
    nothing.  Repeated rows give repeated results.
    """
    counted = staged(_counted(docs), "counted")
    profiles = counted.where("part is null").select("doc_id", "n_shingles", "set_id")
    sizes = profiles.groupBy(F.col("set_id").alias("_set")).agg(F.first("n_shingles").cast("int").alias("n"))
    met = staged(_shared(_postings(docs, _ranks(counted))), "lists")
    met = staged(met.join(sizes, F.col("set_id") == F.col("_set")).drop("_set"), "lists")
    lists = staged(_possible(met), "lists")

    members = lists.select("set_id").distinct()
    samples = staged(profiles.join(members, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "members")

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles.view(np.int64) for shingles in _sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(found, pa.list_(pa.int64()))], ["set_id", "shingles"])

    texts = docs.select("doc_id", "text").where(_among(samples)).join(samples.hint("shuffle_hash"), "doc_id").select("set_id", "text")
    sets = staged(texts.mapInArrow(shingle_sets, "set_id bigint, shingles array<bigint>"), "sets")

    # The most central set of a list is the one with the largest share of listed shingles.
    ranked = lists.withColumn("share", -F.col("alone") / F.col("n"))
    leaders = ranked.groupBy("shingle").agg(F.max(F.struct("share", "set_id", "n", "place", "last", "alone")).alias("top"))
    votes = (lists.alias("x").join(leaders.select("shingle", "top.*").alias("y"), "shingle")
             .where((F.col("x.set_id") != F.col("y.set_id")) & _may_link("x", "y"))
             .groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).agg(F.count("*").alias("votes"), F.first("share").alias("share")))
    nearest = votes.groupBy("a").agg(F.max(F.struct("votes", "share", "b")).alias("best")).select("a", "best.b")
    followers = staged(_linked(nearest, sets).distinct(), "followers")

    # A follower's answer is its leader's; open are the pairs between different answers.
    second = followers.select(F.col("a").alias("b"), F.col("b").alias("c"))
    answers = followers.join(second, "b", "left").select(F.col("a").alias("set_id"), F.coalesce("c", "b").alias("answer"))
    known = staged(lists.join(answers, "set_id", "left").withColumn("answer", F.coalesce("answer", "set_id")), "answers")
    split = (known.groupBy("shingle", "answer").agg(F.count("*").alias("size"))
             .groupBy("shingle").agg(F.max(F.struct("size", "answer"))["answer"].alias("main"), F.count("*").alias("answers"))
             .where("answers > 1").select("shingle", "main"))
    undecided = known.join(split, "shingle")
    pairs = (undecided.where("answer <> main").alias("x").join(undecided.alias("y"), "shingle")
             .where((F.col("x.answer") != F.col("y.answer")) & _may_link("x", "y")
                    & ((F.col("y.answer") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))))
             .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct())
    roots = components(followers.unionByName(_linked(pairs, sets)))

    grouped = profiles.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

"""Near-duplicate documents by MinHash signatures from two permutations.

A document's set is its distinct two-word shingles.  Two documents link when the
Jaccard similarity of their sets is at least 80 %.

* *Circulant signatures.*  The first permutation scatters the shingles over a ring
  of 2^32 places.  The second one ranks the places; turning the ring by k steps and
  taking the set's lowest rank gives coordinate k.  Two permutations thus make the
  whole signature.
* *Banding.*  Four coordinates make a band, 32 bands a signature.  Sets that agree in
  a band are candidates; a pair at the threshold is missed once in 20 million.
* *Exact check.*  Every candidate pair is confirmed on the full sets before it links.

Equal sets are joined once.  Sets that share bands are first compared with one
leader each, so most of a large group of near copies takes one comparison a member.
The sets that this leaves outside are compared with the rest of their family in
blocks, without a row for every pair.  Families whose sets meet in a crowded band are
compared as one family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.llm.components import components
from remitlake.llm.staging import staged
from remitlake.llm.wordhash import hash_words, mix, shingle_hashes, text_slices

SHINGLE = 2
PERCENT = 80
BANDS, ROWS = 32, 4
SLICE = 100_000  # bytes of text that are signed at a time, so that the numbers stay in the processor's cache
STEP = np.uint32(0x9E3779B1)  # how far the ring turns between two coordinates
FILTER_BITS = 22
KIN_PERCENT = 50  # sets as similar as this belong to one family
CROWD = 8  # up to as many sets in a band are compared pair by pair
BLOCK = 200_000  # shingles in a block of sets
SETS_HELD = 256  # sets that a task gathers before it passes them on


def _sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of some texts, sorted within each, and where each text's shingles start."""
    for start, stop, data, offsets in text_slices(column, SLICE):
        hashes, owner = shingle_hashes(*hash_words(data, offsets), SHINGLE)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        hashes, owner = hashes[new], owner[new]
        yield hashes, np.searchsorted(owner, np.arange(stop - start + 1))


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Fingerprint of each set that isn't empty."""
    return mix(np.add.reduceat(mix(hashes), bounds[:-1][np.diff(bounds) > 0])).view(np.int64)


def _ranks(places: np.ndarray) -> np.ndarray:
    """The second permutation: the rank of each place of the ring."""
    x = places ^ (places >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    return x


def signature(hashes: np.ndarray, starts: np.ndarray, length: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``length`` coordinates for each set; ``starts`` are the sets' first shingles."""
    places = (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), length), np.uint32)
    for k in range(length):
        out[:, k] = np.minimum.reduceat(_ranks(places), starts)
        places += STEP
    return out


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One key for each band; equal coordinates in different bands get different keys."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, k])
    return keys.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and the keys of the ``bands`` (null for an empty set)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for hashes, bounds in _sets(batch.column("text")):
                sizes = np.diff(bounds)
                full, row = sizes > 0, np.cumsum(sizes > 0) - 1
                ids, keys = np.zeros(0, np.int64), np.zeros((0, BANDS), np.int64)
                if full.any():
                    ids, keys = _set_ids(hashes, bounds), _bands(signature(hashes, bounds[:-1][full]))
                at = pa.array(row, mask=~full)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(ids).take(at), lists.take(at)],
                    ["doc_id", "n_shingles", "set_id", "bands"])
                first += len(sizes)

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_id bigint, bands array<bigint>")


def _member_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The full sets (``set_id``, ``shingles``) of ``members``, one row each.

    A bitmap of fixed size keeps most other sets from being shuffled.
    """
    words = 1 << (FILTER_BITS - 6)
    slot = F.pmod("set_id", F.lit(1 << FILTER_BITS))
    rows = members.groupBy((slot / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("bits")).collect()
    bitmap = np.zeros(words, np.int64)
    for row in rows:
        bitmap[row["word"]] = row["bits"]
    shipped = docs.sparkSession.sparkContext.broadcast(bitmap)

    def rows_of(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "shingles"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets = [], []
        for batch in batches:
            for hashes, bounds in _sets(batch.column("text")):
                full = np.flatnonzero(np.diff(bounds))
                if not len(full):
                    continue
                found = _set_ids(hashes, bounds)
                place = found & ((1 << FILTER_BITS) - 1)
                for k in np.flatnonzero((shipped.value[place >> 6] >> (place & 63)) & 1):
                    ids.append(int(found[k]))
                    sets.append(hashes[bounds[full[k]]:bounds[full[k] + 1]].view(np.int64))
                if len(ids) >= SETS_HELD:
                    yield rows_of(ids, sets)
                    ids, sets = [], []
        if ids:
            yield rows_of(ids, sets)

    sets = docs.select("text").mapInArrow(pick, "set_id bigint, shingles array<bigint>")
    return sets.join(members, "set_id", "left_semi").dropDuplicates(["set_id"])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``similarity``, the Jaccard similarity of the full sets in per cent, to pairs (``a``, ``b``)."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", (100 * common / (F.size("of_a") + F.size("of_b") - common)).alias("similarity")))


def _links_in_block(block: pa.Table) -> pa.Table:
    """Compare the sets marked ``asks`` with all others of the block by one pass over their shingles.

    Links to one group are equally good, so each set reports one of them.
    """
    asks, ids, roots = (block[c].to_numpy() for c in ("asks", "set_id", "root"))
    shingles = block["shingles"].combine_chunks()
    sizes, values = shingles.value_lengths().to_numpy(), shingles.flatten().to_numpy()
    bounds = np.append(0, np.cumsum(sizes))
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(values, kind="stable")
    values_sorted, owner_sorted = values[order], owner[order]
    found = []
    for k in np.flatnonzero(asks):
        own = values[bounds[k]:bounds[k + 1]]
        low, high = np.searchsorted(values_sorted, own), np.searchsorted(values_sorted, own, "right")
        steps = np.repeat(low - np.append(0, np.cumsum(high - low)[:-1]), high - low) + np.arange((high - low).sum())
        common = np.bincount(owner_sorted[steps], minlength=len(ids))
        near = np.flatnonzero(((100 + PERCENT) * common >= PERCENT * (sizes + sizes[k])) & (roots != roots[k]))
        found += [(ids[k], ids[near[j]]) for j in np.unique(roots[near], return_index=True)[1]]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_in_families(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the groups of a family, for ``members`` (``set_id``, ``n``, ``root``, ``family``).

    The sets outside a family's largest group ask all of its sets.  Both sides are
    cut into blocks of a bounded number of shingles, and every pair of blocks is a
    task's work of its own.
    """
    groups = members.groupBy("family", "root").agg(F.sum("n").alias("n"))
    families = groups.groupBy("family").agg(
        F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("all")).where("main.n < all").select(
        "family", F.col("main.root").alias("main"), F.ceil(F.col("all") / BLOCK).alias("blocks"),
        F.ceil((F.col("all") - F.col("main.n")) / BLOCK).alias("ask_blocks"))
    rows = members.join(families, "family").join(sets, "set_id")

    def block_of(blocks: str, salt: int):
        return F.pmod(F.xxhash64("set_id", F.lit(salt)), F.col(blocks))

    def every(blocks: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    shared = ["family", "set_id", "root", "shingles"]
    asking = rows.where("root <> main").select(*shared, F.lit(True).alias("asks"), block_of("ask_blocks", 0).alias("i"), every("blocks").alias("j"))
    asked = rows.select(*shared, F.lit(False).alias("asks"), block_of("blocks", 1).alias("j"), every("ask_blocks").alias("i"))
    return asking.unionByName(asked).groupBy("family", "i", "j").applyInArrow(_links_in_block, "a bigint, b bigint")


def near_copies(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    ``component_id`` is the smallest id that can be reached over links, the
    document's own included; ``kept`` marks that document.  A text of one word has
    that word as its only shingle.  A null text or one without words has an empty
    set and links with nothing.  Repeated rows give repeated results.  A document
    without an id takes part in links; it has the group's smallest id as its
    component, or none if it is alone, and is kept only in that case.
    """
    signed = staged(_signed(docs), "signed")
    keys = signed.where("set_id is not null").dropDuplicates(["set_id"]).select(
        "set_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("sets")).where("sets > 1")
    met = staged(keys.join(shared, "band"), "bands")
    # The original of a group of copies meets most sets, so it leads them.
    central = met.join(met.groupBy("set_id").agg(F.sum("sets").alias("meets")), "set_id")
    leaders = central.groupBy("band").agg(F.max(F.struct("meets", "set_id", "n")).alias("leader"))
    sets = staged(_member_sets(docs, met.select("set_id").distinct()), "sets")

    def may_link(n: str, m: str):
        return 100 * F.least(n, m) >= PERCENT * F.greatest(n, m)

    # Each set is first compared with the leader that it shares most bands with.
    votes = (met.join(leaders, "band").where((F.col("set_id") != F.col("leader.set_id")) & may_link("n", "leader.n"))
             .groupBy(F.col("set_id").alias("a"), F.col("leader.set_id").alias("b")).agg(
                 F.count("*").alias("votes"), F.max("leader.meets").alias("meets")))
    nearest = votes.groupBy("a").agg(F.max(F.struct("votes", "meets", "b")).alias("best")).select("a", "best.b")
    compared = staged(_compared(nearest, sets), "compared")
    links = compared.where(F.col("similarity") >= PERCENT).select("a", "b")

    # Still open are sets of different groups.  Most are kin, of one large family of copies.
    kin = components(compared.where(F.col("similarity") >= KIN_PERCENT)).select(F.col("node").alias("set_id"), F.col("root").alias("family"))
    groups = components(links).withColumnRenamed("node", "set_id")
    members = met.select("set_id", "n").distinct().join(groups, "set_id", "left").join(kin, "set_id", "left").select(
        "set_id", "n", F.coalesce("root", "set_id").alias("root"), F.coalesce("family", "set_id").alias("family"))
    members = staged(members, "members")
    known = met.select("band", "set_id").join(members, "set_id")
    split = known.groupBy("band").agg(F.min("family").alias("low"), F.max("family").alias("high"), F.count("*").alias("sets")).where("low <> high")
    strangers = staged(known.join(split.select("band", "low", "sets"), "band"), "strangers")
    few = strangers.where(F.col("sets") <= CROWD)
    pairs = few.alias("x").join(few.alias("y"), "band").where(
        (F.col("x.family") < F.col("y.family")) & may_link("x.n", "y.n")).select(
        F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    # Families that meet in a crowded band count as one, so their sets are compared in blocks.
    met_in_crowds = components(strangers.where(F.col("sets") > CROWD).select(F.col("family").alias("a"), F.col("low").alias("b")))
    families = members.join(met_in_crowds.select(F.col("node").alias("family"), F.col("root").alias("larger")), "family", "left").select(
        "set_id", "n", "root", F.coalesce("larger", "family").alias("family"))
    far = _compared(pairs, sets).where(F.col("similarity") >= PERCENT).select("a", "b")
    roots = components(links.unionByName(far).unionByName(_links_in_families(families, sets)))

    grouped = signed.select("doc_id", "n_shingles", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "root", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a source, in id order, form a tree in which up
to three consecutive nodes become their parent; the sources' trees form the tree of
the whole dataset in the same way.  A leaf's proof holds the siblings on its way up.

The trees are worked through in the order of their node labels (level, place).  What
a node tells another one waits in a priority queue under the receiver's label:

* forwards, every node sends its digest to its parent;
* backwards, every node sends the rest of the proof, from itself to the root, to its
  children, until it arrives at the leaves.

A task handles a block of at most 3^6 consecutive nodes and the levels above them up
to a single one, so the queue in its memory is small.  Between blocks the messages
are rows that Spark sorts; each such step climbs six levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.staging import staged
from remitlake.operators.joins import attach_scalar
from remitlake.operators.numbering import dense_ordinal
from remitlake.session import new_run_folder

ARITY = 3
LEVELS = 6  # that a block climbs
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("digest", pa.string()), ("height", pa.int32())])
WAY = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("way", pa.string())])
PROOF = pa.schema([("doc_id", pa.int64()), ("tree", pa.int64()), ("leaf", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string())])

Label = tuple[int, int]  # level above the block's own nodes, place
Step = tuple[str, str]   # siblings to the left and to the right


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row: each value with its length in bytes in front, ``-`` for a null."""
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
        for c in columns.values()]), 256)


def send_up(digests: list[str], height: int) -> tuple[str, dict[Label, list[str]]]:
    """The digest ``height`` levels above some consecutive nodes, and the children of every node passed."""
    queue = [((1, i // ARITY), i, value) for i, value in enumerate(digests)]
    heapify(queue)
    children: dict[Label, list[str]] = {}
    top = digests[0]
    while queue and height:
        (level, place), run = queue[0][0], []
        while queue and queue[0][0] == (level, place):
            run.append(heappop(queue)[2])
        children[level, place] = run
        top = digest("".join(run))
        if level < height:
            heappush(queue, ((level + 1, place // ARITY), place, top))
    return top, children


def send_down(children: dict[Label, list[str]], above: list[Step]) -> list[list[Step]]:
    """The way from each of the block's own nodes to the root; ``above`` is the way from the block's top."""
    top = max(children, default=None)
    if top is None:
        return [above]
    ways = {top: above}
    own: list[list[Step]] = []
    for level, place in sorted(children, reverse=True):  # parents come before their children
        run, way = children[level, place], ways.pop((level, place))
        steps = [[("".join(run[:k]), "".join(run[k + 1:])), *way] for k in range(len(run))]
        if level > 1:
            ways |= {(level - 1, ARITY * place + k): step for k, step in enumerate(steps)}
        else:
            own = steps + own
    return own


def fold(value: str, way: list[Step]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, right in way:
        value = digest(left + value + right)
    return value


def _pack(way: list[Step]) -> str:
    return " ".join(f"{left},{right}" for left, right in way)


def _unpack(way: str) -> list[Step]:
    return [tuple(step.split(",")) for step in way.split(" ")] if way else []


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY ** LEVELS).cast("long"))


def _runs(rows: DataFrame) -> DataFrame:
    """Put the rows of each block (``tree``, ``block``) side by side, in the order of ``place``."""
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The blocks of rows that ``_runs`` arranged, one at a time."""
    run: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if run and (row["tree"], row["block"]) != (run[0]["tree"], run[0]["block"]):
                yield run
                run = []
            run.append(row)
    if run:
        yield run


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """All stages of some trees (``tree``, ``place``, ``digest``, ``height``): the given nodes first, the roots last."""
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _blocks(batches):
            height = min(LEVELS, run[0]["height"])
            top, _ = send_up([row["digest"] for row in run], height)
            yield pa.RecordBatch.from_pylist(
                [{"tree": run[0]["tree"], "place": run[0]["block"], "digest": top, "height": run[0]["height"] - height}], NODE)

    stages = [nodes]
    while stages[-1].where("height > 0").limit(1).count():
        stages.append(staged(_runs(_with_block(stages[-1])).mapInArrow(
            climb, "tree bigint, place bigint, digest string, height int"), "nodes"))
    return stages


def _ways_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], list[list[Step]]]]:
    """Each block's nodes and their ways to the root; the block's first row brings the way from its top."""
    for top, *run in _blocks(batches):
        _, children = send_up([row["digest"] for row in run], min(LEVELS, run[0]["height"]))
        yield run, send_down(children, _unpack(top["way"]))


def _told(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """The blocks of ``nodes``, each led by its message of ``ways`` (``tree``, ``block``, ``way``)."""
    return _runs(_with_block(nodes).unionByName(ways.withColumn("place", F.lit(-1).cast("long")), allowMissingColumns=True))


def _descend(stages: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The ways from the nodes of the first of some stages, given those from the last one."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, found in _ways_of(batches):
            yield pa.RecordBatch.from_pylist(
                [{"tree": row["tree"], "block": row["place"], "way": _pack(way)} for row, way in zip(run, found)], WAY)

    for nodes in reversed(stages[:-1]):
        ways = staged(_told(nodes, ways).mapInArrow(descend, "tree bigint, block bigint, way string"), "ways")
    return ways


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves: the smallest h with 3^h >= n."""
    return F.size(F.filter(F.array(*[F.lit(ARITY ** h) for h in range(40)]), lambda power: power < n))


def _proofs(placed: DataFrame, ways: DataFrame) -> DataFrame:
    """Each leaf's proof and where its claimed digest leads with it."""
    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, found in _ways_of(batches):
            yield pa.RecordBatch.from_pylist([{
                "doc_id": row["doc_id"], "tree": row["tree"], "leaf": row["digest"],
                "proof_sha256": digest("".join(left + right for left, right in way)), "folded_root": fold(row["claimed"], way),
            } for row, way in zip(run, found)], PROOF)

    return _told(placed, ways).mapInArrow(prove, "doc_id bigint, tree bigint, leaf string, proof_sha256 string, folded_root string")


def build_manifest(docs: DataFrame, claimed_text: Column | None = None) -> DataFrame:
    """Digest a table of documents and check each document against the root.

    ``docs`` has ``doc_id`` (bigint), ``source``, ``lang``, ``n_chars`` and ``text``;
    other columns are ignored.  ``claimed_text`` is the text whose membership is
    checked, by default the document's own.  Returns one row per document:
    ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root`` (of all),
    ``proof_sha256`` (of the siblings, from the leaf up, left to right),
    ``folded_root`` (where the claimed text and the proof lead) and ``verified``.

    Nulls are values of their own; a null source is a source and comes first.  Rows
    that repeat an id are leaves of their own, in the order of their digests.  An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    columns = {c: F.col(c) for c in LEAF_COLUMNS}
    claimed = columns | {"text": F.col("text") if claimed_text is None else claimed_text}
    leaves = staged(docs.select("doc_id", "source", leaf_digest(columns).alias("digest"), leaf_digest(claimed).alias("claimed")), "leaves")
    ranked = dense_ordinal(leaves, ["source", "doc_id", "digest"], "ordinal", 0, f"{new_run_folder(spark, 'order')}/leaves")
    # A source's tree is known by its first leaf's ordinal, which keeps the sources in order.
    sources = staged(ranked.groupBy(F.col("source").alias("_source")).agg(F.min("ordinal").alias("tree"), F.count("*").alias("n")), "sources")
    placed = staged(ranked.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "digest", "claimed", "tree", (F.col("ordinal") - F.col("tree")).alias("place"), _height(F.col("n")).alias("height")), "places")
    stages = _climb(placed.select("tree", "place", "digest", "height"))

    roots = stages[-1].select(F.col("tree").alias("source_tree"), F.col("digest").alias("subroot"))
    roots = dense_ordinal(roots, ["source_tree"], "ordinal", -1, f"{new_run_folder(spark, 'order')}/sources")
    whole = _climb(roots.select(F.lit(0).cast("long").alias("tree"), F.col("ordinal").alias("place"), F.col("subroot").alias("digest"),
                                _height(F.lit(sources.count())).alias("height")))
    root = whole[-1].select(F.col("digest").alias("root"))
    from_root = whole[-1].select("tree", F.col("place").alias("block"), F.lit("").alias("way"))
    from_sources = _descend(whole, from_root).join(roots, F.col("block") == F.col("ordinal")).select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("block"), "way")
    proofs = _proofs(placed, _descend(stages[1:], from_sources))
    return attach_scalar(proofs.join(roots, F.col("tree") == F.col("source_tree")), root.agg(F.first("root").alias("root"))).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

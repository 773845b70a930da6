"""Benchmark items planted in documents made for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from remitlake.llm import decontamination as d


def test_planted_items_are_found_and_clean_documents_left(spark, prose):
    items = [(k, " ".join(prose(1000 + k, 12 + 3 * k))) for k in range(12)] + [(50, None), (51, ""), (52, "three short words"), (5, "dup " * 20)]
    docs = []
    for k in range(12):
        before, after = prose(k, 5 * k), prose(500 + k, 200)
        docs.append((k, " ".join(before + [items[k][1].upper() if k % 2 else items[k][1]] + after)))
    edited = items[11][1].split()
    edited[20] = "changed"
    docs += [(20, " ".join(edited)), (21, " ".join(prose(77, 400))), (22, None), (23, ""), (24, "so three short words here"), (25, " ".join(edited[:20]))]
    docs += [(0, docs[0][1])]
    frame = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, item_id string").repartition(3)
    found = d.find_items(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted([(k, k) for k in range(12)] + [(0, 0), (20, 11), (24, 52)])
    exact = [r for r in found if r["doc_id"] < 12]
    assert all((r["first_word"], r["distance"], r["similarity"]) == (5 * r["doc_id"], 0, 1.0) for r in exact)


def brute_force(text: list[str], item: list[str]) -> tuple[float, int, int]:
    """Similarity, first word and length of the item's best window, from all windows."""
    def shingles(words):
        return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))

    span, wanted = min(len(text), len(item)), shingles(item)
    windows = [(shingles(text[at:at + span]), at) for at in range(len(text) - span + 1)]
    alike, at = max(((w & wanted).total() / (w | wanted).total(), -at) for w, at in windows)
    return alike, -at, span


def test_edited_passages_are_found_like_by_brute_force(spark, prose):
    """Items with words replaced, deleted or cut off, alone and inside other text; the edits are made up."""
    rng = random.Random(5)
    items = [prose(3000 + k, 15 + k) for k in range(45)] + [prose(3100, 40) + ["again"] * 7]
    docs = []
    for item in items:
        for edit in range(8):
            words = list(item)
            if edit < 3:
                for _ in range(edit + 1):
                    words[rng.randrange(len(words))] = "changed"
            elif edit < 5:
                del words[rng.randrange(len(words))]
            else:
                del words[len(words) - rng.randint(1, 1 + len(words) // 8):]
            docs.append(words if edit % 2 else prose(len(docs), 9) + words + prose(9000 + len(docs), 30))
    found = d.find_items(spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(docs)], "doc_id long, text string"),
                         spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")).collect()
    wanted = {(k, k // 8): brute_force(words, items[k // 8]) for k, words in enumerate(docs)}
    wanted = {pair: best for pair, best in wanted.items() if best[0] >= d.MIN_SIMILARITY}
    assert {(r["doc_id"], r["item_id"]): (r["similarity"], r["first_word"], r["n_words"]) for r in found} == wanted
    assert len(wanted) > 200 and max(r["distance"] for r in found) > d.RADIUS


def test_index_finds_every_fingerprint_within_the_radius():
    rng = np.random.default_rng(3)
    items = d.Items(list(range(200)), [" ".join(str(x) for x in rng.integers(0, 60, 20)) for _ in range(200)])
    near = items.prints[:, None] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (200, 40, 9)).astype(np.uint64), axis=2)
    probes = near.ravel()
    distance = np.bitwise_count(probes[:, None] ^ items.prints[None, :])
    wanted = {(int(w), int(i)) for w, i in np.argwhere(distance <= d.RADIUS)}
    assert {(w, i) for w, i, _ in items.near(probes, 20)} == wanted and len(wanted) > 200


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert d.find_items(docs, items).count() == 0
    assert d.find_items(docs.limit(0), items.unionByName(docs.withColumnRenamed("doc_id", "item_id"))).count() == 0

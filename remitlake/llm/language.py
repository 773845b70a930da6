"""Language identification by compression.

A text is compressed once per language with a zstandard dictionary of that
language's raw text; the language whose dictionary leaves the fewest bytes wins.
Texts are compressed in blocks, so a long text is judged as a whole and every
block can use the dictionary.  A prediction is rejected where the runner-up needs
almost as few bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
BLOCK_BYTES = 8192
ROWS_JUDGED = 500  # rows that a task holds as Python strings at a time
ASCII_WORDS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: str | None) -> bytes:
    """Lower-case words without ASCII marks and digits, as UTF-8 with single blanks around them.

    Empty if the text has no letter of any script.
    """
    kept = b" ".join((text or "").lower().encode("utf-8", "replace").translate(ASCII_WORDS).split())
    return b" %b " % kept if kept and any(map(str.isalpha, text)) else b""


def learn(labelled: DataFrame, sample_docs: int = 100, sample_chars: int = 1000) -> dict[str, bytes]:
    """Raw dictionary text for each language of ``labelled`` (``doc_id``, ``text``, ``lang``).

    A bounded sample is enough to fit the dictionaries: about ``sample_docs``
    documents per language, chosen by a hash of their id, and ``sample_chars``
    characters of each.  Rows without text or language teach nothing.  Languages
    come in order of their labelled documents, the most frequent first.
    """
    known = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_docs / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    rows = (known.where(place < F.element_at(share, F.col("lang")) * (1 << 30))
            .select("lang", place.alias("place"), F.substring("text", 1, sample_chars).alias("text"))
            .collect())
    rows.sort(key=lambda r: (r["lang"], r["place"], r["text"]))
    texts: dict[str, list[bytes]] = {lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}
    for row in rows:
        if kept := letters(row["text"]):
            texts[row["lang"]].append(kept)
    return {lang: b"".join(parts) for lang, parts in texts.items() if parts}


class Classifier:
    """Compressors of all languages; built once per task.

    Where two languages need equally many bytes, the one named first wins.
    """

    def __init__(self, samples: Mapping[str, bytes]):
        self.languages = list(samples)
        self.compressors = []
        for lang in self.languages:
            # A lazy search for matches of four bytes and more, at the cost of a quick level.
            how = zstandard.ZstdCompressionParameters.from_level(
                5, source_size=BLOCK_BYTES, dict_size=len(samples[lang]), strategy=zstandard.STRATEGY_LAZY, min_match=4, search_log=2,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            words = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=how)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, compression_params=how))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and the share of bytes by which it beats the runner-up."""
        kept = letters(text)
        if not kept or not self.languages:
            return UNKNOWN, 0.0
        blocks = [kept[i:i + BLOCK_BYTES] for i in range(0, len(kept), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), k) for k, c in enumerate(self.compressors))
        return self.languages[sizes[0][1]], 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]


def identify(docs: DataFrame, samples: Mapping[str, bytes], min_margin: float = 0.01, min_bytes: int = 200) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1, the margin) and ``rejected`` to ``docs``.

    Only ``text`` is looked at.  A null text or one without letters is ``und``
    with score 0 and rejected; so is everything when no language was learned.
    Other texts are rejected when their margin is below ``min_margin``, unless they
    are shorter than ``min_bytes``: a few words always leave a narrow margin.
    Columns of ``docs`` with these three names are replaced.
    """
    added = ("lang_pred", "score", "rejected")
    kept = docs.drop(*added)
    names = kept.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(samples)
        for batch in (whole.slice(k, ROWS_JUDGED) for whole in batches for k in range(0, whole.num_rows, ROWS_JUDGED)):
            texts = [text.as_py() for text in batch.column(names.index("text"))]
            found = [classify(text) for text in texts]
            rejected = [lang == UNKNOWN or score < min_margin and len(text.encode("utf-8", "replace")) >= min_bytes
                        for text, (lang, score) in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64()),
                 pa.array(rejected, pa.bool_())],
                names=[*names, *added])

    schema = T.StructType([*kept.schema.fields, *T.StructType.fromDDL("lang_pred string, score double, rejected boolean")])
    return kept.mapInArrow(predict, schema)

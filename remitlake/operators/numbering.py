"""Dense, ordered row numbers without a single-task window.

``dense_ordinal`` numbers rows 1..n in a given order: the rows are range-
partitioned and sorted (balanced tasks, ranges in order), each row gets its
partition index and position from ``monotonically_increasing_id`` (partition
index in the upper 31 bits, position in the lower 33), the per-partition
counts -- one counter per partition -- are prefix-summed, and each row adds
its partition's offset.  The tagged rows are written once, so every later
read sees the same partitions and numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def dense_ordinal(df: DataFrame, order: Sequence[str], name: str, base: int, scratch: str) -> DataFrame:
    """``df`` with ``name`` = ``base`` + the row's 1-based position in ``order``."""
    spark = df.sparkSession
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged.write.mode("overwrite").parquet(scratch)
    tagged = spark.read.schema(tagged.schema).parquet(scratch)
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    # One counter per partition: bounded by the partition count, not the data.
    counts = sorted((r["_part"], r["_n"]) for r in
                    tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], base
    for p, n in counts:
        offsets += [F.lit(p), F.lit(total)]
        total += n
    if not offsets:
        return tagged.withColumn(name, F.lit(None).cast("bigint")).drop("_mid")
    offset = F.element_at(F.create_map(*offsets), part)
    return (tagged.withColumn(name, offset + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
            .drop("_mid"))

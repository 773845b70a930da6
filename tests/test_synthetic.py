"""The synthetic payment generator: valid records, reproducible, skewed as declared."""

from __future__ import annotations

from pyspark.sql import functions as F

from remitlake.operators import classify as K
from remitlake.sources.synthetic import generate_transactions


def test_records_are_valid_and_reproducible(spark):
    a = generate_transactions(spark, 3000, seed=7)
    b = generate_transactions(spark, 3000, seed=7).repartition(5)
    assert a.exceptAll(b).count() == 0 and a.count() == 3000
    assert a.where(F.col("sender_id") == F.col("receiver_id")).count() == 0
    assert a.where((F.col("amount") < 1) | (F.col("amount") > 10000)).count() == 0
    raw = a.select(*[F.col(c).cast("string").alias(c) for c in a.columns], F.lit(None).cast("string").alias("shape_error"))
    assert K.validate(raw).where(F.size("schema_errors") > 0).count() == 0


def test_skew_gives_the_first_senders_their_share(spark):
    df = generate_transactions(spark, 40_000, people=100, seed=3, skew=1.0)
    assert abs(df.where("sender_id <= 10").count() / 40_000 - 0.1 ** 0.5) < 0.02
    assert df.where("amount < 2500").count() > df.where("amount > 5000").count()
    assert df.where(F.col("sender_id") == F.col("receiver_id")).count() == 0

"""Text expressions shared by views and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, exactly as stored (null if either is null)."""
    return F.concat(first, F.lit(" "), last)


def stage_label(stage_name: Column, stage: Column) -> Column:
    """``'{life stage name} ({life stage})'``, e.g. ``Early Career (25-34)``."""
    return F.concat(stage_name, F.lit(" ("), stage, F.lit(")"))


def money_text(amount: Column) -> Column:
    """A decimal amount with exactly two decimals and no exponent (a scale-2
    decimal prints in plain notation)."""
    return amount.cast("decimal(38,2)").cast("string")

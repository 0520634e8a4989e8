"""Column expressions for the controversy score."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def balance(share_for: Column) -> Column:
    """Measure how evenly an audience is split: 1 for a 50/50 split, 0 when unanimous."""
    return 1 - 2 * F.abs(share_for - 0.5)


def controversy(spread: Column, balance_score: Column) -> Column:
    """Multiply spread by balance, so only widely dispersed, evenly split ratings score high."""
    return spread * balance_score

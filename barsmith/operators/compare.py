"""Finding what differs between two large tables without moving what is equal.

Both tables are summed up by group first, such as one series' month: the hashes of a group's rows are
combined inside each map task, so one short row for each group is shuffled. Only rows of groups whose
sums differ need to be joined and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.joins import sized


def _fingerprints(df: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    row = F.xxhash64(*[F.col(c) for c in [*group, *values]])
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(row).alias("_xor"),
                                  F.sum(F.shiftrightunsigned(row, 32)).alias("_sum"))


def unequal_groups(df: DataFrame, other: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    """Keys of the groups of ``df`` whose rows, by ``values``, aren't exactly those of the same group in ``other``.

    Rows with a NULL group key match no group and are always reported.
    """
    pair = [_fingerprints(t, group, values) for t in (df, other)]
    return sized(pair[0].join(pair[1], [*group, "_n", "_xor", "_sum"], "left_anti").select(*group))

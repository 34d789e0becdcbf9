"""How the operators join small sides with large tables.

No join carries a broadcast hint. Spark broadcasts a side whose size in bytes is below
``spark.sql.autoBroadcastJoinThreshold``, and it knows the size of stored tables. Sides that are
computed from large tables are written first, so that their size is known as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsmith.sources.tables import new_table_path, write_and_reload


def sized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, so that Spark knows its size when it joins it."""
    return write_and_reload(df, new_table_path(df.sparkSession, "join_side"))

"""Report ordering: number the rows of a DataFrame by a total order.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task.  Here the rows are range-partitioned and sorted by the order
keys across the cluster and checkpointed once, each partition counts its
rows, and the partition offsets (one small row per partition, a proven size
bound) are broadcast back, so numbering costs one sort and never funnels the
data through one task.  The checkpoint (written to the shared checkpoint
folder) freezes the partition each row landed in, so the counts and the
numbered rows come from the same run, the input is computed only once, and a
lost executor cannot change the layout between the two reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"
_POS = "__pos"
_START = "__start"


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str = "row_no", number_type: str = "int"
) -> DataFrame:
    """Add ``name`` (from 1) following ``order``; ties are broken arbitrarily.

    The result comes out in ``order``: partitions follow the key ranges and
    each is sorted, so no second shuffle is needed to present it.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = (
        df.orderBy(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: the position of its first row and its row count.
    sizes = ranked.groupBy(_PART).agg(
        F.min(_POS).alias("__first"), F.count(F.lit(1)).alias("__rows")
    )
    starts = sizes.select(
        _PART,
        "__first",
        (
            F.coalesce(
                F.sum("__rows").over(
                    Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias(_START),
    )
    numbered = ranked.join(F.broadcast(starts), _PART).withColumn(
        name, (F.col(_START) + F.col(_POS) - F.col("__first") + 1).cast(number_type)
    )
    return numbered.drop(_PART, _POS, _START, "__first").sortWithinPartitions(name)

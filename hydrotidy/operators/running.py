"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotidy.operators.joins import join_null_safe

Combine = Callable[[Column, Column], Column]
SUM: tuple[Callable[[Column], Column], Combine] = (F.sum, lambda a, b: a + b)
XOR: tuple[Callable[[Column], Column], Combine] = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def running(df: DataFrame, group: list[str], block: str, order: list[Column | str], kind, **totals: Column) -> DataFrame:
    """Add, per name in ``totals``, what its values make up (``kind``: SUM or XOR) over all earlier rows of the group.

    ``block`` cuts every group into ranges in the order of ``order``. Each range is one window; only its total crosses
    to the later ranges, so a group that holds a third of all rows still spreads over many tasks.
    """
    total, combine = kind
    inside = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    ranges = df.groupBy(*group, block).agg(*(total(value).alias(name) for name, value in totals.items()))
    ranges = ranges.select(*group, block, *(F.coalesce(total(name).over(earlier), zero).alias(f"{name}_earlier") for name in totals))
    local = df.withColumns({name: F.coalesce(total(value).over(inside), zero) for name, value in totals.items()})
    met = join_null_safe(local, ranges, [*group, block])
    return met.withColumns({name: combine(F.col(name), F.col(f"{name}_earlier")) for name in totals}).drop(*(f"{name}_earlier" for name in totals))

"""Window functions over ordered groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
)

from tillhouse.operators.frames import null_safe_join
from tillhouse.scratch import materialize

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-resistant window functions within groups. The sort order must have no ties.

    A regular window sends each group to one task. Here the rows are range-partitioned into even slices, so a
    skewed group spans many. Each function is computed within a slice and corrected by a *carry* from the group's
    other slices. Only a group that crosses a slice boundary has a carry, so there is at most one per slice, and
    the carries are broadcast.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition the rows. The boundaries are sampled, so the result is materialized to keep them stable."""
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        return cls(materialize(sliced), keys, order)

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns computed so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group, as a 64-bit integer."""
        return self.running_sum(name, lit(1))

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of ``value``, including the current row. ``value`` must not be null."""
        local_sum = F.sum(value).over(
            self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._with_carry(
            name,
            per_slice=F.sum(value),
            across=lambda slice_sum, window: F.sum(slice_sum).over(
                window.rowsBetween(*_PRECEDING_ROWS)
            ),
            result=local_sum + coalesce(_CARRY_COLUMN, lit(0)),
        )

    def max_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum of ``value`` over the preceding rows, or null in a group's first row."""
        return self._with_carry(
            name,
            per_slice=F.max(value),
            across=lambda slice_max, window: F.max(slice_max).over(
                window.rowsBetween(*_PRECEDING_ROWS)
            ),
            result=greatest(
                F.max(value).over(self._within_slice().rowsBetween(*_PRECEDING_ROWS)),
                _CARRY_COLUMN,
            ),
        )

    def next_value(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value``, or null in a group's last row. ``value`` must not be null."""
        return self._with_carry(
            name,
            per_slice=min_by(value, struct(*self.order)),
            across=lambda first_value, window: lead(first_value).over(window),
            result=coalesce(lead(value).over(self._within_slice()), _CARRY_COLUMN),
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(*self.order)

    def _with_carry(
        self,
        name: str,
        per_slice: Column,
        across: Callable[[Column, WindowSpec], Column],
        result: Column,
    ) -> OrderedGroups:
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carries = (
            self.sliced.groupBy(_SLICE_COLUMN, *self.keys)
            .agg(per_slice.alias(_CARRY_COLUMN))
            .withColumn(_CARRY_COLUMN, across(col(_CARRY_COLUMN), window))
            .where(col(_CARRY_COLUMN).isNotNull())
        )
        joined = null_safe_join(
            self.sliced, broadcast(carries), [_SLICE_COLUMN, *self.keys], "left"
        )
        return replace(self, sliced=joined.withColumn(name, result).drop(_CARRY_COLUMN))

"""Merge-on-read tables with one row per key, where upsert cost scales with the change rather than the table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tillhouse.operators.frames import empty_dataframe, null_safe_join
from tillhouse.operators.ranking import keep_first
from tillhouse.scratch import materialize
from tillhouse.sources.tables import Partitioning, Warehouse, build_pruning_filter

_REVISION = "revision"
_DELETED = "borrada"
_TIER = "nivel"
_REVISIONS_PER_MERGE = 16


class MergeOnReadTable:
    """A table that appends changes under increasing revisions and resolves the latest row per key on read.

    Compaction is tiered: every 16th revision merges the small files of the last 16 and drops superseded rows,
    every 256th merges those results, and so on. Write amplification is therefore logarithmic.

    Streams use their batch ids as revisions. Rewriting the latest revision is idempotent, and the prior state
    stays readable through ``before`` until the next revision is written. With ``sequence_by``, the row with the
    highest values in those columns is treated as the latest, regardless of write order.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        partition_by: Partitioning,
        sequence_by: Sequence[str] = (),
    ) -> None:
        self.keys = list(keys)
        self._order = [*map(desc, sequence_by), desc(_REVISION)]
        self._partition_by = dict(partition_by)
        self._versions = warehouse.table(
            name, {_TIER: col(_TIER), **self._partition_by}
        )

    def exists(self) -> bool:
        return self._versions.exists()

    def location(self) -> str:
        """Return the directory containing all row versions."""
        return self._versions.location()

    def create_if_missing(self, columns: DataFrame | str) -> MergeOnReadTable:
        """Create an empty table if none exists, from a batch or streaming DataFrame's schema or a DDL string."""
        if not self.exists():
            empty_df = empty_dataframe(
                self._versions.spark,
                columns if isinstance(columns, str) else columns.schema,
            )
            self._versions.create_if_missing(
                _with_revision_metadata(empty_df, 0, lit(False))
            )
        return self

    def clear(self) -> None:
        """Truncate the table."""
        if self.exists():
            self._versions.replace(
                self._versions.read().limit(0).withColumn(_TIER, lit(0))
            )

    def read(self, where: Column | None = None, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding revision ``before``.

        ``where`` is pushed down to the scan and may reference hidden partition columns. If it matches an older
        version of a key, it must also match the latest one. Any predicate on the key columns satisfies this.
        """
        return self._newest(self._versions.read(where=where), before)

    def matching(
        self,
        lookup_df: DataFrame,
        on: Sequence[str],
        before: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Like ``read``, but semi-joined to ``lookup_df`` on a subset of the key columns.

        The table should be partitioned by the first join key, whose min/max bounds are used to prune files.
        If it is partitioned by something else, pass ``where`` to prune the scan instead.
        """
        if self._versions.never_filled():
            return self.read().limit(0)
        where = (
            build_pruning_filter(lookup_df, on[0], self._partition_by)
            if where is None
            else where
        )
        pruned_df = self._versions.read(where=where)
        return self._newest(
            null_safe_join(
                pruned_df, lookup_df.select(*on).distinct(), on, "left_semi"
            ),
            before,
        )

    def changes(self, revision: int) -> DataFrame:
        """Return the rows upserted at ``revision``, which must be the latest revision."""
        return self.read((col(_TIER) == 0) & (col(_REVISION) == revision))

    def affected_by(self, revision: int, on: Sequence[str]) -> DataFrame:
        """Return the current rows matching the latest revision's ``changes``, or all rows for revision 0."""
        return self.matching(self.changes(revision), on) if revision else self.read()

    def upsert(
        self, rows: DataFrame, revision: int | None = None, deleted: str | None = None
    ) -> None:
        """Upsert rows, which must be unique by key. ``revision`` defaults to the next unused revision.

        ``deleted`` names an extra boolean column that marks the keys to delete.
        """
        is_deleted, drop_cols = (
            (col(deleted), [deleted]) if deleted else (lit(False), [])
        )
        self.create_if_missing(rows.drop(*drop_cols))
        if revision is None:
            revision = _next_revision(self._tier(0)) or _next_revision(
                self._versions.read()
            )
        changes_df = _with_revision_metadata(rows, revision, is_deleted).drop(
            *drop_cols
        )
        num_full_tiers = next(
            n
            for n in count()
            if not revision or revision % _REVISIONS_PER_MERGE ** (n + 1)
        )
        if num_full_tiers:
            self._merge_and_add(materialize(changes_df), revision, num_full_tiers)
        else:
            self._versions.append(changes_df)

    def _merge_and_add(
        self, changes_df: DataFrame, revision: int, num_full_tiers: int
    ) -> None:
        """Compact full tiers top-down, promoting each before it is overwritten, then write the changes to tier 0."""
        self._versions.append(self._promoted(num_full_tiers - 1, revision))
        for tier in reversed(range(num_full_tiers)):
            replacement_df = self._promoted(tier - 1, revision) if tier else changes_df
            self._versions.replace_partitions(
                replacement_df, self._versions.partitions_of(self._tier(tier))
            )

    def _tier(self, tier: int) -> DataFrame:
        return self._versions.read(where=col(_TIER) == tier).withColumn(
            _TIER, lit(tier)
        )

    def _promoted(self, tier: int, revision: int) -> DataFrame:
        """Return a tier's latest rows, sorted by key for the next tier, excluding any failed write of ``revision``."""
        latest_df = keep_first(
            self._tier(tier).where(col(_REVISION) < revision), self.keys, self._order
        )
        promoted_df = latest_df.withColumns(
            {_TIER: lit(tier + 1), **self._partition_by}
        )
        return promoted_df.orderBy(_TIER, *self._partition_by, *self.keys)

    def _newest(self, versions_df: DataFrame, before: int | None) -> DataFrame:
        if before is not None:
            versions_df = versions_df.where(col(_REVISION) < before)
        return (
            keep_first(versions_df, self.keys, self._order)
            .where(~col(_DELETED))
            .drop(_REVISION, _DELETED)
        )


def _next_revision(versions_df: DataFrame) -> int:
    return versions_df.agg(F.max(_REVISION) + 1).first()[0] or 0


def _with_revision_metadata(
    rows: DataFrame, revision: int, deleted: Column
) -> DataFrame:
    return rows.withColumns(
        {_REVISION: lit(revision).cast("long"), _DELETED: deleted, _TIER: lit(0)}
    )

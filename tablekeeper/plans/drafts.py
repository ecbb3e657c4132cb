"""Staged edits to a stored table, with a cost proportional to the changed rows rather than the table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablekeeper.operators.joins import (
    broadcast_if_few,
    null_safe_join,
    split_by_bloom_filter,
    union_all,
)
from tablekeeper.operators.skew import is_broadcastable
from tablekeeper.session import run_concurrently
from tablekeeper.sources.store import Transaction, Snapshot

# Estimated size in a broadcast table of a key made up of a few numbers and codes.
KEY_ROW_BYTES = 128


class _Edit(NamedTuple):
    apply: Callable[[DataFrame], DataFrame]
    keys: DataFrame | None
    count: int


@dataclass(frozen=True)
class TableDraft:
    """The ``stored`` contents of a ``table`` and a job's pending edits to it.

    Each edit declares the keys it may change and passes all other rows through. It therefore has the same effect on
    the full table, which later job steps read, as on the affected files, which are the only ones rewritten.
    ``key_bytes`` is the maximum size of one key, used to decide whether the keys can be broadcast.
    """

    table: str
    stored: DataFrame
    key_bytes: int = KEY_ROW_BYTES
    _edits: tuple[_Edit, ...] = ()
    _expected: DataFrame | None = None

    @classmethod
    def of(
        cls, snapshot: Snapshot, table: str, key_bytes: int = KEY_ROW_BYTES
    ) -> TableDraft:
        """Create a draft of ``table`` with no pending edits."""
        return cls(table, snapshot.read(table), key_bytes)

    def edit(
        self, keys: DataFrame, count: int, transform: Callable[[DataFrame], DataFrame]
    ) -> TableDraft:
        """Return a draft with ``transform`` staged. It may update, delete or insert rows matching ``keys``.

        ``count`` is an upper bound on the number of keys. All edits must use the same key columns.
        ``transform`` may add helper columns.
        """
        return replace(self, _edits=(*self._edits, _Edit(transform, keys, count)))

    def exchange(self, keys: DataFrame, *replacements: DataFrame) -> TableDraft:
        """Return a draft with the rows matching ``keys`` deleted and any ``replacements`` inserted.

        Matching is null-safe. ``keys`` is counted and read several times, so it should be cheap to compute.
        """
        count = keys.count()
        hinted_keys = broadcast_if_few(keys, count, self.key_bytes)

        def replace_rows(df: DataFrame) -> DataFrame:
            return union_all(
                null_safe_join(df, hinted_keys, keys.columns, "left_anti"),
                *replacements,
            )

        return self.edit(keys, count, replace_rows) if count else self

    def append(self, new_rows: DataFrame) -> TableDraft:
        """Return a draft with ``new_rows`` appended."""
        return replace(
            self,
            _edits=(*self._edits, _Edit(lambda df: union_all(df, new_rows), None, 0)),
        )

    def expect(self, keys: DataFrame) -> TableDraft:
        """Return a draft that records the ``keys`` later jobs will change, using the same key columns as the edits.

        These rows and the edited rows are written to separate files, so those jobs do not have to rewrite the rest.
        """
        return replace(self, _expected=keys)

    def rows(self) -> DataFrame:
        """Return the full table with all edits applied, including their helper columns."""
        return self._applied(self.stored)

    def write(self, txn: Transaction) -> None:
        """Rewrite the files containing edited keys and append the new rows. Other files are left untouched.

        All edited and new rows are written to the table's last part.
        """
        keyed_edits = [edit for edit in self._edits if edit.count]
        if keyed_edits:
            keys = union_all(*(edit.keys for edit in keyed_edits))
            count = sum(edit.count for edit in keyed_edits)
            affected = txn.excerpt(
                self.table, broadcast_if_few(keys, count, self.key_bytes)
            )
            if self._expected is None or is_broadcastable(self.stored):
                output_dfs = [self._applied(affected.rows)]
            else:
                candidates, unchanged = split_by_bloom_filter(
                    affected.rows, union_all(keys, self._expected), keys.columns
                )
                output_dfs = [unchanged, self._applied(candidates)]
            txn.replace_excerpt(
                affected, *(df.selectExpr(*self.stored.columns) for df in output_dfs)
            )
        elif any(edit.keys is None for edit in self._edits):
            txn.append(
                self.table,
                self._applied(self.stored.limit(0)).selectExpr(*self.stored.columns),
            )

    def _applied(self, df: DataFrame) -> DataFrame:
        return reduce(lambda acc, edit: edit.apply(acc), self._edits, df)


def write_all(txn: Transaction, *drafts: TableDraft) -> None:
    """Write multiple table drafts concurrently."""
    run_concurrently(txn.store.spark, *(partial(draft.write, txn) for draft in drafts))

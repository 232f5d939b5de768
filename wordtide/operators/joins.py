"""Skew-aware lookup joins, for data where a few hot keys account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, col, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, StringType

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.session import checkpoint

MAX_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class Lookup:
    """A lookup table with unique keys, checkpointed and sized once to choose a safe join strategy.

    ``weight`` names the column holding the number of rows expected to join to each key, or a value
    proportional to it.
    """

    table: DataFrame
    keys: list[str]
    weight: str
    size: int
    total_weight: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str], weight: str) -> Lookup:
        """Checkpoint ``table`` and compute its size and total weight."""
        checkpointed = checkpoint(table)
        totals = checkpointed.agg(
            coalesce_to_zero(F.sum(_row_bytes(checkpointed))),
            coalesce_to_zero(F.sum(weight)),
        ).first()
        # limit(0) tells the optimizer that the table is empty, so it can eliminate its joins.
        return cls(
            checkpointed if totals[0] else checkpointed.limit(0),
            list(keys),
            weight,
            *totals,
        )

    def renamed(self, renames: dict[str, str], keys: Sequence[str]) -> Lookup:
        """Return a copy with renamed columns and new join ``keys``, which must be unique."""
        return replace(
            self, table=self.table.withColumnsRenamed(renames), keys=list(keys)
        )

    def join(self, df: DataFrame, how: Literal["inner", "left"] = "inner") -> DataFrame:
        """Add the lookup table's columns to ``df`` with an inner or left join.

        A small table is broadcast in full. For a large one, only hot keys are broadcast: those
        whose share of the weight is at least their share of the broadcast limit, so together they
        fit within it. In text data they match most rows. Only the remaining rows are shuffled, and
        none of their keys exceeds a few millionths of the weight. In that case ``df`` is scanned
        twice, so it should already be materialized.
        """
        if self.size <= MAX_BROADCAST_BYTES:
            return df.join(broadcast(self.table), self.keys, how)
        weight_fraction = col(self.weight) / (self.total_weight or 1)
        is_hot = weight_fraction * MAX_BROADCAST_BYTES >= _row_bytes(self.table)
        hot_keys = broadcast(self.table.filter(is_hot))
        cold_keys = self.table.filter(~is_hot)
        unmatched = df.join(hot_keys, self.keys, "left_anti")
        return df.join(hot_keys, self.keys).unionByName(
            unmatched.join(cold_keys, self.keys, how)
        )


def build_totals_lookup(counts: DataFrame, key: str, name: str) -> Lookup:
    """Build a lookup with the sum of ``cnt`` per ``key`` in column ``name``."""
    return Lookup.of(counts.groupBy(key).agg(F.sum("cnt").alias(name)), [key], name)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``table`` fits the broadcast limit; otherwise return it unchanged.

    Estimating the size scans the table, so it should be materialized or cheap to compute.
    """
    (size_bytes,) = table.agg(coalesce_to_zero(F.sum(_row_bytes(table)))).first()
    return broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table


def _row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size, for numeric, numeric array, string and binary columns."""
    size_bytes = lit(8 * (len(table.columns) + 1))
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_bytes += coalesce_to_zero(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            size_bytes += 8 * coalesce_to_zero(array_size(field.name))
    return size_bytes

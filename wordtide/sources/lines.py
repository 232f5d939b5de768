"""The reader output that jobs consume: valid lines and rejected input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

REJECT_REASON_COLUMN = "set_aside_as"


@dataclass(frozen=True)
class Input:
    """Valid and rejected rows in one DataFrame, so a job can produce all outputs from one scan.

    Column ``set_aside_as`` is null for rows with a valid ``line``, and otherwise one of ``reasons``.
    """

    rows: DataFrame
    reasons: tuple[str, ...] = ()

    @classmethod
    def of_lines(cls, lines: DataFrame) -> Input:
        """Create an input with no rejected rows."""
        return cls(lines.withColumn(REJECT_REASON_COLUMN, lit(None).cast("string")))

    @property
    def lines(self) -> DataFrame:
        """The valid rows to count."""
        return self.rows.filter(col(REJECT_REASON_COLUMN).isNull()).drop(
            REJECT_REASON_COLUMN
        )

    def set_aside(self, reason: str) -> DataFrame:
        """Return the rows rejected for ``reason``."""
        return self.rows.filter(col(REJECT_REASON_COLUMN) == reason).drop(
            REJECT_REASON_COLUMN
        )

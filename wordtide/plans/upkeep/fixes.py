"""Apply headline corrections and withdrawals to stored counts without a full recount."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, first, inline, struct, when

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.operators.counts import sum_counts, yearly_counts
from wordtide.operators.joins import Lookup, broadcast_if_small
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import lines_with_year
from wordtide.session import checkpoint, new_temp_path, run_concurrently
from wordtide.sinks.versioned import VersionedTable, latest_per_key
from wordtide.sinks.yearly import YearlyCounts
from wordtide.sources.tables import SCHEMAS, read_corpus, read_table

# Field order sets precedence among a line's fixes: latest fixed_at, then highest fix_id.
FIX_TYPE = "STRUCT<fixed_at: TIMESTAMP, fix_id: BIGINT, line: STRING>"


class CorrectedCounts:
    """Yearly counts of a corpus, stored under ``base_dir`` and updated by batches of fixes.

    The active fix for each line is also stored, so a newer fix retracts the word counts of the
    previous one, and a duplicate or superseded fix is a no-op.
    """

    def __init__(self, lines: DataFrame, stop: WordSet, base_dir: str) -> None:
        spark = lines.sparkSession
        self.lines = lines
        self.stop = stop
        self.counts = YearlyCounts(spark, f"{base_dir}/counts")
        self.in_force = VersionedTable(
            spark,
            f"{base_dir}/fixes",
            f"line_id BIGINT, fix {FIX_TYPE}",
            latest_per_key("line_id"),
        )
        self.unknown = VersionedTable(
            spark, f"{base_dir}/unknown_lines", SCHEMAS["line_fixes"]
        )

    def apply(self, fixes: DataFrame, delivery: str) -> DataFrame:
        """Apply a batch of fixes. If interrupted, retry with the same batch and ``delivery``.

        Returns ``(year, word, old_cnt, new_cnt)`` for each changed count.
        """
        spark = fixes.sparkSession
        _, lookup = run_concurrently(
            spark,
            partial(
                self.counts.replace, yearly_counts(self.lines, self.stop), "unfixed"
            ),
            partial(self._named_lines, fixes, delivery),
        )
        matched = lookup.table.filter(col("copies").isNotNull())
        updates = matched.filter(
            col("previous").isNull() | (col("fix") > col("previous"))
        )
        run_concurrently(
            spark,
            partial(self.counts.add, self._count_changes(updates), delivery),
            partial(self.in_force.apply, updates, delivery),
            partial(
                self.unknown.apply,
                lookup.join(fixes).filter("copies IS NULL"),
                delivery,
            ),
        )
        old_counts = self.counts.read_before(delivery).withColumnRenamed(
            "cnt", "old_cnt"
        )
        new_counts = self.counts.changes(delivery).withColumnRenamed("cnt", "new_cnt")
        return new_counts.join(old_counts, ["year", "word"], "left").select(
            "year", "word", coalesce_to_zero("old_cnt").alias("old_cnt"), "new_cnt"
        )

    def _lines_near(self, ids: DataFrame) -> DataFrame:
        """Return a superset of the lines matching ``ids``."""
        return self.lines

    def _named_lines(self, fixes: DataFrame, delivery: str) -> Lookup:
        """Build a lookup of the latest and previous fix for each line ID in ``fixes``.

        IDs found in the corpus also get their original text and number of copies. Duplicates are
        aggregated before any shuffle. If the IDs can be broadcast, Spark also filters by them
        first, so unaffected lines are never shuffled.
        """
        text = when(~col("withdrawn"), col("line")).alias("line")
        max_fix = F.max(struct("fixed_at", "fix_id", text)).alias("fix")
        latest = checkpoint(
            fixes.groupBy("line_id").agg(max_fix, count("*").alias("fix_cnt"))
        )
        ids = latest.select("line_id")
        originals = (
            self._lines_near(ids)
            .groupBy("line_id")
            .agg(first("line").alias("original"), count("*").alias("copies"))
            .join(broadcast_if_small(ids), "line_id", "left_semi")
        )
        previous = self.in_force.read_before(delivery, ids).withColumnRenamed(
            "fix", "previous"
        )
        enriched = latest.join(originals, "line_id", "left").join(
            previous, "line_id", "left"
        )
        return Lookup.of(enriched, ["line_id"], "fix_cnt")

    def _count_changes(self, updates: DataFrame) -> DataFrame:
        """Compute yearly word count deltas: the corrected text minus the text it replaces."""
        old_text = when(col("previous").isNull(), col("original")).otherwise(
            col("previous.line")
        )
        line_deltas = array(
            struct(old_text.alias("line"), (-col("copies")).alias("cnt")),
            struct(col("fix.line").alias("line"), col("copies").alias("cnt")),
        )
        tokens = kept_tokens(
            lines_with_year(updates.select(inline(line_deltas))), self.stop
        )
        return sum_counts(tokens, ["year"]).filter(col("cnt") != 0)


def apply_line_fixes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply editorial fixes to the stored yearly counts and return the counts that changed.

    Returns ``(year, word, old_cnt, new_cnt)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    counts = CorrectedCounts(
        lines, stop_words, output or new_temp_path(spark, "apply_line_fixes")
    )
    return counts.apply(
        read_table(spark, data_dir, "line_fixes"), delivery="line_fixes"
    )

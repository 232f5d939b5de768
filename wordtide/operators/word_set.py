"""A set of words to match tokens against, such as a stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    expr,
    length,
    sha2,
    split,
    when,
)

from wordtide.operators.joins import Lookup, broadcast_if_small
from wordtide.session import checkpoint

# A set within both limits is at most 0.5 MB and is inlined in the query plan.
MAX_INLINE_WORDS = 5_000
MAX_INLINE_LETTERS = 100


class WordSet:
    """The entries in a DataFrame's ``word`` column, matched exactly against whole words.

    Entries are never trimmed or lowercased, so nulls and entries containing anything but ASCII
    letters never match. ``WordSet()`` is the empty set.

    The size is checked once. A small set becomes an ``IN`` list, which costs a hash lookup and
    needs no shuffle, even for arrays and streams. A larger set is matched with a join.
    """

    def __init__(self, entries: DataFrame | None = None) -> None:
        self._table: DataFrame | None = None
        self._in_list = ""
        if entries is None:
            return
        words = entries.filter(F.col("word").rlike(r"^[A-Za-z]+\z"))
        inlinable_word = when(length("word") <= MAX_INLINE_LETTERS, F.col("word"))
        candidates = [
            row[0] for row in words.select(inlinable_word).take(MAX_INLINE_WORDS + 1)
        ]
        if len(candidates) > MAX_INLINE_WORDS or None in candidates:
            table = words.select(F.col("word").alias("_entry")).distinct()
            self._table = broadcast_if_small(checkpoint(table))
        else:
            self._in_list = ", ".join(f"'{word}'" for word in sorted(set(candidates)))

    def flag(self, df: DataFrame, name: str, col: str = "word") -> DataFrame:
        """Add a boolean column ``name`` indicating whether the word in ``col`` is in the set."""
        if self._table is None:
            return df.withColumn(name, expr(self._holds(f"`{col}`")))
        joined = df.join(self._table, F.col(col) == F.col("_entry"), "left")
        return joined.withColumn(name, F.col("_entry").isNotNull()).drop("_entry")

    def drop_from(self, df: DataFrame, col: str = "word") -> DataFrame:
        """Return the rows whose word in ``col`` is not in the set."""
        if self._table is None:
            return df.filter(f"NOT {self._holds(f'`{col}`')}")
        return df.join(self._table, F.col(col) == F.col("_entry"), "left_anti")

    def drop_from_arrays(self, df: DataFrame, col: str = "words") -> DataFrame:
        """Remove the set's words from array column ``col``, preserving order and duplicates."""
        return self._filter_arrays(df, col, "NOT")

    def keep_in_arrays(self, df: DataFrame, col: str = "words") -> DataFrame:
        """Keep only the set's words in array column ``col``, preserving order and duplicates."""
        return self._filter_arrays(df, col, "")

    def _holds(self, word_sql: str) -> str:
        return f"({word_sql} IN ({self._in_list}))" if self._in_list else "false"

    def _filter_arrays(self, df: DataFrame, col: str, negation: str) -> DataFrame:
        if self._table is None:
            predicate = self._holds("w")
        else:
            df = self._with_members(df, col)
            predicate = "array_contains(_members, w)"
        filtered = expr(f"filter(`{col}`, w -> {negation} {predicate})")
        return df.withColumn(col, filtered).drop("_digest", "_copies", "_members")

    def _with_members(self, df: DataFrame, col: str) -> DataFrame:
        """Add ``_members``: the array's words in the set, computed once per distinct array."""
        digest = sha2(concat_ws(" ", col), 256).alias("_digest")
        df = checkpoint(df.select("*", digest))
        words = df.select("_digest", explode_outer(array_distinct(col)).alias("word"))
        matched_words = array_join(
            collect_list(when(F.col("is_member"), F.col("word"))), " "
        )
        members = (
            self.flag(words.groupBy("_digest", "word").count(), "is_member")
            .groupBy("_digest")
            .agg(F.max("count").alias("_copies"), matched_words.alias("_members"))
        )
        joined = Lookup.of(members, ["_digest"], "_copies").join(df)
        return joined.withColumn("_members", explode(array(split("_members", " "))))


NO_STOP_WORDS = WordSet()

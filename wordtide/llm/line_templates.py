"""Remove boilerplate lines by template mining, using a fixed-depth log parsing tree.

The tree (Drain; He et al., 2017) routes each line to a leaf by its token count and leading tokens.
Within a leaf, the positions where similar lines differ are variable fields, so that
``Posted by Ann in the forum at 9:15`` becomes ``Posted by <*> in the forum at <*>``.

A sequential parser merges lines in input order. Here the fields are derived from counts, so the
result is order-independent and no leaf is collected into a single task. A token's *support* is the
number of lines in its leaf that have it at the same position. A line's required tokens are those
with the highest support, as many as the similarity threshold demands. Tokens with less than half
the minimum support of the required tokens are variable. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    get,
    lit,
    md5,
    posexplode,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.operators.joins import Lookup
from wordtide.session import checkpoint, scratch_tables

WILDCARD = "<*>"
# Numbers, dates, IDs, email addresses and URLs are variable regardless of position.
VARIABLE_TOKEN_PATTERN = "[0-9@]|://"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and thresholds for boilerplate detection.

    The first ``leading_tokens`` tokens determine the leaf. ``similarity`` is the minimum fraction
    of a line's tokens that must be fixed in its template. A template is recurring if it appears in
    at least ``min_docs`` documents.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_docs: int = 5

    def __post_init__(self) -> None:
        if self.leading_tokens < 0 or not 0 < self.similarity <= 1 or self.min_docs < 2:
            raise ValueError(
                "Expected leading_tokens >= 0, 0 < similarity <= 1 and min_docs >= 2"
            )


def recurring_templates(docs: DataFrame, tree: TemplateTree | None = None) -> DataFrame:
    """Return ``(template, n_docs, n_lines)`` for each template `drop_template_lines` removes."""
    tree = tree or TemplateTree()
    with scratch_tables(docs.sparkSession) as materialize:
        return checkpoint(
            _find_recurring_templates(_assign_templates(docs, tree, materialize), tree)
        )


def drop_template_lines(docs: DataFrame, tree: TemplateTree | None = None) -> DataFrame:
    """Remove all lines from ``text`` whose template recurs across documents.

    Adds ``n_lines`` (the original line count) and ``n_dropped``. Lines are split on line feeds, and
    tokens on spaces, tabs and carriage returns. Retained lines are preserved byte for byte, and
    blank lines are always retained. Deduplicate first: a document repeated under enough IDs is
    treated entirely as boilerplate.

    Null text stays null with 0 lines; text with every line removed becomes empty. Long texts and
    lines are never truncated. Rows with the same ID count as one document, as do rows with a null
    ID and the same text; each row is still cleaned and returned. Empty input gives empty output.
    Other columns pass through, unless their names collide with the added columns.
    """
    tree = tree or TemplateTree()
    with scratch_tables(docs.sparkSession) as materialize:
        templated = _assign_templates(docs, tree, materialize)
        lines = materialize(templated.withColumn("template", unhex(md5("template"))))
        recurring_lookup = Lookup.of(
            _find_recurring_templates(lines, tree), ["template"], "n_lines"
        )
        dropped_lines = checkpoint(
            recurring_lookup.join(lines)
            .groupBy("doc")
            .agg(collect_list("line_no").alias("dropped"))
        )

    keyed_docs = docs.drop("n_lines", "n_dropped").select(
        _doc_key().alias("doc"), struct("*").alias("row")
    )
    # Use a shuffle hash join built on the line numbers to avoid sorting the texts.
    joined = keyed_docs.join(dropped_lines.hint("shuffle_hash"), "doc", "left")
    lines = col("lines")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    cleaned_text = coalesce(
        array_join(transform(retained_indices, lambda i: lines[i]), "\n"), "row.text"
    )
    return (
        joined.withColumn("lines", split("row.text", "\n"))
        .select(
            col("row").withField("text", cleaned_text).alias("row"),
            coalesce_to_zero(array_size(lines)).cast("long").alias("n_lines"),
            coalesce_to_zero(array_size("dropped")).cast("long").alias("n_dropped"),
        )
        .select("row.*", "n_lines", "n_dropped")
    )


def _doc_key() -> Column:
    """Build the document join key: the ID, plus a text hash to handle null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def _mask_token(token: Column) -> Column:
    return when(token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``(doc, line_no, tokens, leaf)`` for every non-blank line."""
    normalized_text = replace(replace("text", lit("\t"), lit(" ")), lit("\r"), lit(" "))
    leading_tokens = [_mask_token(get("tokens", i)) for i in range(tree.leading_tokens)]
    return (
        docs.select(_doc_key().alias("doc"), "text")
        .select(
            "doc", posexplode(split(normalized_text, "\n")).alias("line_no", "line")
        )
        .filter(trim("line") != "")
        .select("doc", "line_no", array_remove(split("line", " "), "").alias("tokens"))
        .withColumn("leaf", xxhash64(size("tokens"), *leading_tokens))
    )


def _assign_templates(
    docs: DataFrame, tree: TemplateTree, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(doc, line_no, template)`` for lines with enough frequent tokens to recur."""

    def find_frequent_keys(df: DataFrame, key: str) -> Lookup:
        counts = df.groupBy(key).agg(count("*").alias("support"))
        return Lookup.of(
            counts.filter(col("support") >= tree.min_docs), [key], "support"
        )

    # Most prose lines fall in infrequent leaves, so filter them out before exploding the tokens.
    lines = _parse_lines(docs, tree)
    lines = materialize(find_frequent_keys(lines, "leaf").join(lines).drop("support"))
    cells = (
        lines.withColumn("n_tokens", size("tokens"))
        .select("*", posexplode("tokens").alias("place", "token"))
        .withColumn("token", _mask_token(col("token")))
        .withColumn("cell", xxhash64("leaf", "place", "token"))
    )
    n_required_tokens = ceil(F.round(col("n_tokens") * tree.similarity, 6)).cast("int")
    min_support = get(sort_array("cells.support", asc=False), n_required_tokens - 1)
    fixed_cells = F.filter("cells", lambda cell: 2 * cell.support >= col("weakest"))
    return (
        find_frequent_keys(cells, "cell")
        .join(cells)
        .groupBy("doc", "line_no", "n_tokens")
        .agg(collect_set(struct("place", "token", "support")).alias("cells"))
        .filter(size("cells") >= n_required_tokens)
        # Wrap the value in a generator so Spark evaluates it once instead of once per token.
        .withColumn("weakest", explode(array(min_support)))
        .withColumn("fixed", sort_array(fixed_cells))
        .select(
            "doc",
            "line_no",
            _build_template(col("fixed"), col("n_tokens")).alias("template"),
        )
    )


def _build_template(fixed_cells: Column, n_tokens: Column) -> Column:
    """Join the sorted fixed ``(place, token)`` cells, filling other positions with wildcards."""

    def prepend_wildcards(cell: Column, index: Column) -> Column:
        prev_position = coalesce(get(fixed_cells, index - 1).place, lit(-1))
        return concat(
            repeat(lit(f"{WILDCARD} "), cell.place - prev_position - 1), cell.token
        )

    trailing_wildcards = repeat(
        lit(f" {WILDCARD}"), n_tokens - 1 - element_at(fixed_cells, -1).place
    )
    return concat(
        array_join(transform(fixed_cells, prepend_wildcards), " "), trailing_wildcards
    )


def _find_recurring_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    fallback_key = when(col("doc.doc_id").isNull(), col("doc.digest"))
    per_doc = lines.groupBy("template", "doc.doc_id", fallback_key).count()
    aggregations = [count("*").alias("n_docs"), F.sum("count").alias("n_lines")]
    return (
        per_doc.groupBy("template")
        .agg(*aggregations)
        .filter(col("n_docs") >= tree.min_docs)
    )

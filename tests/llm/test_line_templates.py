"""Test that boilerplate lines, including variable fields, are removed and other lines preserved."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col, expr, lit, md5, translate

from tests.llm.corpus import (
    VOCABULARY,
    collect_column_by_id,
    documents,
    generate_text,
    create_texts_df,
)
from tests.support import rows
from wordtide.llm import TemplateTree, drop_template_lines, recurring_templates


def reference_remove_boilerplate(texts, tree):
    token_keys = {}
    for doc_id, text in enumerate(texts):
        for line_number, line in enumerate(text.split("\n")):
            tokens = [
                "<*>" if re.search("[0-9@]|://", token) else token
                for token in line.split()
            ]
            leaf = len(tokens), *tokens[: tree.leading_tokens]
            token_keys[doc_id, line_number] = [
                (leaf, *indexed_token) for indexed_token in enumerate(tokens)
            ]
    support = Counter(key for line in token_keys.values() for key in line)
    occurrences = defaultdict(set)
    for location, line in token_keys.items():
        counts = sorted((support[key] for key in line), reverse=True)
        if (
            line
            and (cutoff := counts[math.ceil(tree.similarity * len(line)) - 1])
            >= tree.min_docs
        ):
            min_support = max(cutoff / 2, tree.min_docs)
            occurrences[tuple(key for key in line if support[key] >= min_support)].add(
                location
            )
    dropped = set().union(
        *(
            locs
            for locs in occurrences.values()
            if len({d for d, _ in locs}) >= tree.min_docs
        )
    )
    return [
        "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in dropped
        )
        for doc_id, text in enumerate(texts)
    ]


def test_masks_variable_fields_and_preserves_prose(spark):
    bodies = [
        f"  {generate_text(n, 9)}\r\n\nPosted by {generate_text(-n - 1, 6)}"
        for n in range(12)
    ]
    texts = [
        f"Posted by {VOCABULARY[n]} in\tthe  forum at 9:{n}\n{body}\nPage {n} of 12"
        + "\nonly four have this line" * (n < 4)
        for n, body in enumerate(bodies)
    ]
    docs = create_texts_df(spark, texts)
    assert rows(recurring_templates(docs)) == [
        ("Page <*> of <*>", 12, 12),
        ("Posted by <*> in the forum at <*>", 12, 12),
    ]
    assert rows(
        drop_template_lines(docs).select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (n, body + "\nonly four have this line" * (n < 4), 5 + (n < 4), 2)
        for n, body in enumerate(bodies)
    ]


def test_matches_reference_on_random_lines_without_broadcasts(spark, limit_broadcasts):
    rng = random.Random(0)
    tree = TemplateTree(leading_tokens=1, similarity=0.5, min_docs=3)
    tokens = ["a", "b", "c", "7", *VOCABULARY[:40]]
    weights = [40, 20, 10, 5, *40 * [1]]
    texts = [
        "\n".join(
            " ".join(rng.choices(tokens, weights, k=length)) for length in range(9)
        )
        for _ in range(120)
    ]
    limit_broadcasts(500)
    expected = reference_remove_boilerplate(texts, tree)
    assert (
        collect_column_by_id(
            drop_template_lines(create_texts_df(spark, texts), tree), "text"
        )
        == expected
    )
    assert 0.2 < sum(map(len, expected)) / sum(map(len, texts)) < 0.9


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 30_000)
    data = [(1, None), (2, ""), *2 * [(3, "menu\nmine\nmine")], (3, "mine\nmenu")]
    data += [(None, "menu"), (4, f"{long_text}\nend"), (5, long_text)]
    conflicting_cols = {
        name: lit(0) for name in ("n_lines", "doc", "row", "lines", "dropped")
    }
    docs = documents(spark, data).withColumns(conflicting_cols)
    clean_df = drop_template_lines(docs, TemplateTree(min_docs=2))
    assert rows(
        clean_df.select("doc_id", "text", "n_lines", "n_dropped", "dropped")
    ) == [
        (1, None, 0, 0, 0),
        (2, "", 1, 0, 0),
        (3, "mine", 2, 1, 0),
        *2 * [(3, "mine\nmine", 3, 1, 0)],
        (4, "end", 2, 1, 0),
        (5, "", 1, 1, 0),
        (None, "", 1, 1, 0),
    ]


def test_drops_correct_line_per_document_with_many_null_ids(spark):
    unique_line = translate(md5(col("id").cast("string")), "0123456789", "ghijklmnop")
    docs = spark.range(300_000).withColumn("own", unique_line)
    text = expr("if(id % 2 = 0, own || '\\nmenu', 'menu\\n' || own)")
    docs = docs.withColumns({"doc_id": lit(None).cast("long"), "text": text})
    assert rows(drop_template_lines(docs).filter("text != own")) == []


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_template_lines(create_texts_df(spark, []))) == []

"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

from wordtide.llm.chat import format_chats, render_turns, train_transcript_model
from wordtide.llm.decontamination import drop_contaminated, find_benchmark_items
from wordtide.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from wordtide.llm.language import (
    identify_languages,
    keep_languages,
    train_language_model,
)
from wordtide.llm.license_templates import LicenseTemplate
from wordtide.llm.licenses import scan_licenses
from wordtide.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    recurring_templates,
)
from wordtide.llm.mixing import Mix, mix_documents, select_blocks
from wordtide.llm.personal_data import find_personal_data, redact_personal_data
from wordtide.llm.sharding import SlotMaps, shard_documents, write_shards
from wordtide.llm.vector_search import quantized, top_inner_products

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "LicenseTemplate",
    "Mix",
    "SlotMaps",
    "TemplateTree",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_template_lines",
    "find_benchmark_items",
    "find_personal_data",
    "format_chats",
    "identify_languages",
    "jaccard_components",
    "jaccard_links",
    "keep_languages",
    "mix_documents",
    "quantized",
    "recurring_templates",
    "redact_personal_data",
    "render_turns",
    "scan_licenses",
    "select_blocks",
    "shard_documents",
    "top_inner_products",
    "train_language_model",
    "train_transcript_model",
    "write_shards",
]

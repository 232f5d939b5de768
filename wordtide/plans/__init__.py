"""Jobs, organized by topic.

Each module defines its DataFrame transformations, followed by its named queries. A named query
takes ``(spark, data_dir)`` and applies the transformations to the standard tables in that folder.
Queries that write data also take ``output``, which defaults to a new shared folder.
"""

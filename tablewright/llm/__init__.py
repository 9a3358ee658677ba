"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack.

Operators take a DataFrame with an integer id column and a text column, both with configurable
names. They read no other columns unless requested, so extra columns never cause name collisions.
The id column is named ``doc_id`` in the output. Nothing else in the library depends on this package.
"""

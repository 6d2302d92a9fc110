"""Operators that prepare a text corpus for language-model training.

Nothing else in the library depends on this package. Documents are DataFrames with `doc_id` and
`text` columns. Operators that add columns overwrite any with the same name and preserve the rest.
"""

"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column.
Operators that add columns overwrite existing columns of the same name and preserve all others.
Nothing else in the library depends on this package.
"""

"""Operators that turn a raw text corpus into training data. The rest of the library does not depend on them.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Other columns are never read. Operators that add
columns overwrite any existing columns with the same names.
"""

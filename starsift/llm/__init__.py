"""Operators that prepare a text corpus for language model training.

They take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted
otherwise, null text is treated as empty, texts are never truncated, empty input produces empty
output, and extra columns are ignored or passed through regardless of their names.

Nothing else in the package depends on this subpackage.
"""

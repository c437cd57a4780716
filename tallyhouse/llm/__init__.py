"""Operators that turn a text corpus into training data for language models.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, null text is treated as empty, text is never truncated, empty input produces
empty output, and other columns are ignored. Operators named ``with_...`` add columns to every input
row, including duplicates, and overwrite existing columns with the same names.
"""

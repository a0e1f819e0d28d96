"""Operators that turn a raw text corpus into training data for language models.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Extra columns are
ignored regardless of name, and empty input produces an empty result.
"""

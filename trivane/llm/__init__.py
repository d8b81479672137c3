"""Operators that turn a raw corpus into training data for language models.

Documents are rows with at least ``doc_id`` (an integer) and ``text``. All columns are nullable and duplicate rows
are allowed. Extra columns pass through regardless of name, unless an operator adds a column with the same name,
which overwrites them. Empty input produces an empty result with the usual schema.
"""

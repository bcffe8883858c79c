"""Operators that turn raw documents and web pages into training data for language models.

A documents table has an integer ``doc_id`` column and a ``text`` column. Operators read only their documented columns,
so extra columns with any name are allowed. Unless stated otherwise, an operator returns one row per input row
(including duplicate rows and null ids), treats null text as empty, and returns an empty result for empty input.
"""

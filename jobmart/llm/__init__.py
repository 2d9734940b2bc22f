"""Operators that turn raw text into training data for language models.

Each module holds one operator on DataFrames of documents (``doc_id``, ``text``
and any further columns); ``queries`` applies them to the stored tables.
Nothing outside this subpackage imports it.
"""

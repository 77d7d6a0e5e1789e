"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with ``doc_id`` (long) and ``text`` columns and processes the text without
truncation. Null text is treated as empty. ``jobs`` applies the operators to a data directory with
production settings.
"""

from loadlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

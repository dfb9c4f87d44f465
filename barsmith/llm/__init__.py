"""Operators that turn a table of documents into training data for language models.

Every operator takes a table with an integer ``doc_id`` and a ``text`` column
(other columns may be there and never change a result) and returns a DataFrame.
"""

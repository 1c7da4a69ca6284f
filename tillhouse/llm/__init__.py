"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follows these conventions:

* Every row is a separate document, even if its id is null or duplicated, or the entire row is a duplicate.
* Null text is treated as an empty string, and an empty input produces an empty result.
* Other columns pass through unchanged, unless a result column of the same name overwrites them.
"""

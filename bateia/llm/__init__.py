"""Operators that turn web pages and documents into training data for language models.

Document tables have `doc_id` and `text` columns; page tables have `page_id`, `url` and `html`. Null text
is always treated as an empty string. Nothing else in the library depends on this package.
"""

"""Operators that turn crawled pages and documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``.
Each operator selects only the columns it needs, so extra columns may have any name. Nothing outside
this subpackage imports it.
"""

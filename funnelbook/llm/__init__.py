"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame operator, and :mod:`funnelbook.llm.queries` applies them to a directory of tables.
Documents have ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null text is treated as empty,
ids may be null or duplicated, text is never truncated, other columns are ignored regardless of their names, and empty
input produces empty output.
"""

"""Prepare a text corpus for language model training: archive, filter, deduplicate, search and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, texts are never truncated, each input row produces
its own output row, empty input produces empty output, and extra columns are neither read nor
overwritten, regardless of their names.
"""

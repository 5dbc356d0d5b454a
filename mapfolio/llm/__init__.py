"""Corpus preparation for language models: extraction, filtering, deduplication and tokenization.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, null ids sort last, duplicate rows are
separate documents, extra columns are ignored or passed through unchanged regardless of their
names, and empty input produces empty output.
"""

"""Text preprocessing for LLM training: filtering, deduplication, tokenization and archive I/O.

Operators take a DataFrame of *documents* with an integer ``doc_id`` and a string ``text``.
They all process the full text, treat null text as empty, and accept an empty DataFrame. Extra
columns never collide with temporary columns: an operator either ignores them or passes them
through, and an output column overwrites an input column of the same name.

A document is never split across tasks. The classifier, decontamination and repeated-span removal
use arrays of up to about 80 bytes per character of the longest document.
"""

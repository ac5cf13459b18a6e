"""Text preprocessing for LLM training: extraction, filtering, deduplication, scanning, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They process the full text
and treat null text as empty. Extra columns are ignored regardless of name, and functions that filter or repeat
documents pass them through unchanged. Empty input produces an empty result. Unless an operator specifies otherwise,
words are delimited by ASCII whitespace.
"""

"""Operators that prepare LLM training data from a text corpus.

They take documents with ``doc_id`` and ``text`` columns and follow these conventions unless documented otherwise:

* Null text is treated as an empty string, and text of any length is processed without truncation.
* Other columns pass through. An output column overwrites any input column of the same name (case-insensitive).
* A document is identified by its ``doc_id`` and text. Rows that share both count as one document and get the
  same result. A null ``doc_id`` sorts last. The deduplication operators reject non-integer IDs.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

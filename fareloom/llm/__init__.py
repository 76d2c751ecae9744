"""Operators that prepare a text corpus for training a language model.

They filter, deduplicate, decontaminate, tokenize and archive. Unless documented otherwise, each
operator takes a DataFrame with ``doc_id`` and ``text`` columns and follows this contract:

* All input rows are preserved, including duplicates, and results are added as new columns.
* An input column with the same name as a result column is overwritten; all others pass through.
* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the same output schema.
"""

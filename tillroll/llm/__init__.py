"""Text corpus preparation for language model training: cleaning, deduplication and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Each has
a wrapper that takes ``(spark, data_dir)`` and applies it to a full source table. Nothing else in
Tillroll depends on this subpackage.
"""

"""Text corpus preparation for language-model training: filter, deduplicate, decontaminate, mix and shard.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Those named
``with_...`` preserve all input rows and columns, except that added columns overwrite existing ones of the same name.
"""

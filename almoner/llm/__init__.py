"""Prepare a text corpus for language-model training: cleaning, deduplication, tokenization and sharding.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text``. Unless its docstring says
otherwise, these conventions apply:

- Null text is treated as an empty string. Text is never truncated.
- Each input row is a separate document, even if ``doc_id`` is null or the row is a duplicate.
- Other columns are never read. An added column overwrites any existing column with the same name.
- Empty input produces an empty result with the normal output schema.
"""

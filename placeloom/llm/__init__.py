"""Prepare a text corpus for language-model training: scan, score, deduplicate, tokenise, shard.

Every operator takes a DataFrame of documents with a string column (``text_column``) and, where
documents are compared, an integer id (``id_column``). All operators follow these rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Every input row gets a result, including duplicate rows. Empty input produces empty output.
- Other columns are never read. An input column with the same name as an output is overwritten.

Nothing else in the library depends on this package.
"""

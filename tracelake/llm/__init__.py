"""Text corpus preparation for language model training: filtering, deduplication, extraction and tokenization.

Documents are rows with an integer `doc_id` and a `text` column. All operators follow these rules:

- Null text is treated as empty, and text is always processed in full. Empty input produces empty output.
- Operators only interpret the columns they document. Output columns overwrite existing columns of the same name.
- Ties between documents are broken by ascending `doc_id`, nulls last. Duplicate rows get the same result.
"""

"""Prepare text corpora for language model training: filter, deduplicate, score, pack and shard.

Every operator takes documents with `doc_id` (integer) and `text` columns and follows these rules:

- Null text is treated as an empty string. Texts are always processed in full.
- Documents are ordered by `doc_id`, nulls last, with a hash of the text as the tiebreaker.
- Rows with the same id and text are duplicates of one document and tie in that ordering.
- Other columns pass through unchanged regardless of name, except that an output column overwrites
  an input column with the same name.
- Empty input produces empty output.
"""

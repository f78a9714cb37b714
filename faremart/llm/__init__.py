"""Corpus preparation for language model training: filtering, scanning, tokenization and search.

Document operators read the `doc_id` and `text` columns. Unless documented otherwise, null text is
treated as empty, duplicate rows each get a result, and empty input produces empty output. Other
columns never affect the result, and are overwritten if they share a name with an output column.
"""

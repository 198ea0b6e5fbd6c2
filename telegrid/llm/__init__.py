"""Operators for preparing text corpora and embeddings as training data.

Each module holds one operator; `queries` applies them to the `documents`,
`embeddings` and `labels` tables.
"""

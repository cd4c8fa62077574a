"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Operators that add columns overwrite
existing columns of the same name and pass all others through.
"""

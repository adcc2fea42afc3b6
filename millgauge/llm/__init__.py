"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame with their documented input columns, usually ``doc_id`` and ``text``.
Those that add columns overwrite any input column of the same name and pass all others through.
Empty input produces an empty result. Nothing else in the library depends on this package.
"""

"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

Nothing else in the library imports this package. It additionally requires ``tokenizers``,
``sentencepiece``, ``xxhash``, ``zstandard`` and ``pyahocorasick`` on the driver and executors.

Per-document operations are exposed as column functions and do not affect other columns.
Corpus-level operations take a DataFrame with ``doc_id`` and ``text`` and read only the columns
they explicitly reference, so other columns can have any name.
"""

"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` applies each one to a data folder.

- ``token_counts``: exact histogram of encoded lengths and what any context limit keeps of it.
- ``pieces``: SentencePiece encoding and decoding over a table of distinct words.
- ``line_rules``: quality rules with cross-document line frequency.
- ``fingerprints``: consistent weighted sampling signatures.
- ``url_filter``: rule lists and gradient-boosted trees over URL features.
- ``secret_scan``: credentials found near keywords and confirmed by their checksums.
- ``near_copies``: set similarity join of word shingles under several token orders.
- ``quality``: attention-based multiple-instance quality classifier.
- ``language``: language identification with error-correcting output codes.
- ``mixing``: sources mixed to target weights by pivotal rounding.
- ``manifest``: Merkle manifest of a table with a witness for every row.
- ``repeats``: passages that stand earlier in the corpus, found by fixed blocks and removed.
- ``phrases``: phrases whose words occur together more often than apart.
"""

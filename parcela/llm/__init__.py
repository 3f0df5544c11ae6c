"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:
duplicates (``exact_dedup``, ``simhash``), classifiers (``toxicity``,
``quality``, ``language``), licence scans (``licences``), mixing
(``mixing``), packing, encoding and token files (``packing``,
``byte_pairs``, ``token_store``), vector search and clusters
(``neighbours``, ``centroids``) and proofs of integrity (``manifest``).
``queries`` applies them to a folder of tables.
"""

"""Preparation of text for training language models.

Deduplication (substring_dedup, simhash), fingerprints (lexicon_fingerprint), filters
(toxicity, html_text), scans for secrets and personal data (secret_scan, personal_data),
tokenizing, counting and packing (word_bpe, token_counts, packing), vector search (vector_search,
hard_negatives) and conversations (conversation_repair). Each operator
takes DataFrames and returns DataFrames; jobs holds ready-made runs over stored tables.
"""

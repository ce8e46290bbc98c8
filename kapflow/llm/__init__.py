"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents or web pages:
near-duplicate detection, token counts, sharding, line removal, main-text
extraction, sampled segmentation, language identification, benchmark
decontamination, quality rules and toxicity scores. ``jobs`` applies them to a
folder of tables.
"""

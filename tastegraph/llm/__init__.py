"""Operators for preparing language-model training data.

Each module holds one operator over text tables: licence detection, mixing
sources, exact vector search, chat formatting, piece tokenisation, token
counts, quality classification and rules, fuzzy fingerprints, main-text
extraction, near-duplicate grouping, hard negatives and whitening.
:mod:`tastegraph.llm.jobs` applies them to the tables of a data folder.
"""

"""Operators for preparing language-model training text, as functions of DataFrames.

chat_format      render conversations with a chat template that always parses back
ngram_join       link documents whose word shingles nearly agree, and group them
decontamination  find benchmark passages in documents; drop documents or cut passages
sharding         shuffle documents into shards of equal row counts
topk_search      exact inner-product search over embedding vectors
line_dedup       drop lines that most pages of a host repeat
mixing           draw sources in proportion to target weights
toxicity         a factorization machine over hashed terms
quality          an additive model of text statistics with pairwise terms
language_id      a linear-chain random field that labels each word's language

`jobs` holds the same as jobs of (spark, folder).
"""

"""Corpus preparation for language-model training.

Each module holds one operator: duplicate removal, sequence packing, source
mixing, URL rules, text quality, language-model scores, near-duplicate joins,
toxicity, chat rendering and vector near-duplicates. Operators take DataFrames;
:mod:`fxloom.llm.jobs` applies them to whole stored tables.
"""

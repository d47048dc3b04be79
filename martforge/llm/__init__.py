"""Corpus preparation for language-model training: filters, duplicates, tokens, search, extraction.

Each module holds one operator; :mod:`martforge.llm.jobs` applies them to a folder of tables.
"""

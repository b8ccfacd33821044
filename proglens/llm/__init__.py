"""Preparing text corpora for language-model training: counting, filtering, deduplicating, mixing and sharding.

Operators take and return DataFrames; `jobs` binds them to a folder of tables.
"""

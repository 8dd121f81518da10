"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, encoding.

Every operator takes and returns DataFrames; ``vectag.llm.jobs`` applies them to a folder of
tables. Nothing outside this subpackage imports it.
"""

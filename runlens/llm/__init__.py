"""Preparing text corpora for training language models.

Every operator takes and returns DataFrames; ``runlens.llm.queries`` holds the
jobs that apply them to a folder of tables. Nothing else in the library
imports this subpackage.
"""

"""Preparing text for language-model training: deduplication, filtering,
decontamination, chat formatting, sharding and sequence packing.

Every operator takes DataFrames and returns a DataFrame; ``run_*`` functions
apply one to the tables of a folder.
"""

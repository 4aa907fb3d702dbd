"""Reusable table operators: top rows per group, size-checked broadcast and
hot-key split joins, exact and approximate medians, a distributed global row
index, keyed upserts, and helpers that lay rows out over tasks."""

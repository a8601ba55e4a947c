"""Composed plans: the model build with its checks, the incremental upsert, the raw reload."""

"""Reusable relational operators."""

from leadflow.operators.relational import (distinct_sorted, hash_sample, keep_first,
                                           last_wins_lookup, merge_distinct_sorted,
                                           top_k_per_group)

__all__ = ["distinct_sorted", "hash_sample", "keep_first", "last_wins_lookup",
           "merge_distinct_sorted", "top_k_per_group"]

"""Generic DataFrame operators: merges, deduplication and key joins."""

from trialkit.operators.joins import (kept_apart, lookup_dimension, remap_keys, restrict_tables,
                                      restrict_to_keys, trial_keys)

__all__ = ["kept_apart", "lookup_dimension", "remap_keys", "restrict_tables", "restrict_to_keys", "trial_keys",
           
           ]

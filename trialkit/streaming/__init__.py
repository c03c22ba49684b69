"""Incremental and streaming loads with restartable checkpoints."""

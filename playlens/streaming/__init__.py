"""Structured Streaming jobs: incremental play bounds, impact rates, label shares and
curated tracking tables, each restartable from its checkpoint without loss or duplication."""

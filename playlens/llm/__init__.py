"""Preparation of language-model training text: filtering, de-duplication, mixing and output."""

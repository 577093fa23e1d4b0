"""Operators for preparing language-model training text: counting, filtering, deduplicating,
decontaminating and mixing documents, and threading conversations."""

"""Prepare text for language model training: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this subpackage. Its operators pass through unused
columns, and output columns overwrite existing columns with the same name.
"""

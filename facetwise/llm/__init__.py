"""Text corpus preparation for language model training.

Covers filtering, deduplication, decontamination, search, web archives and source mixing. Nothing
else in the library depends on this package.
"""

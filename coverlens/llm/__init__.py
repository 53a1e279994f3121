"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. :mod:`coverlens.llm.jobs` applies each of them to the
tables in a source directory. Nothing else in the library depends on this subpackage.
"""

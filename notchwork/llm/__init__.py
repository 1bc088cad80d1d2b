"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, all operators follow these conventions:

* Null text is treated as an empty string. There is no length limit, and text is never truncated.
* Every input row is counted and gets its own result, including duplicates and rows with a null ID.
* Empty input produces an empty result with the usual schema.
* Operators that add columns preserve all other columns, whatever their names. An input column with
  the same name as an added column is overwritten.
"""

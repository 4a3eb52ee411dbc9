"""Text corpus preprocessing for language model training.

All operators follow these conventions:

- A *word* is a run of characters other than ASCII whitespace (space, and tab to carriage return).
- Null text is treated as an empty string, and an empty DataFrame produces an empty result.
- Operators that add columns preserve all other input columns, regardless of their names. An input
  column with the same name as an added column is overwritten.
- Apart from rounding, results do not depend on input partitioning or row order.

Nothing else in chatlens depends on this package.
"""

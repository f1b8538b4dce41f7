"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame and read only the columns they specify, so extra columns are allowed.
Null text is treated as an empty string, and empty input produces an empty result.
"""

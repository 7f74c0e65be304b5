"""Operators that turn a raw text corpus into training data for a language model.

Each operator has its own module, and ``queries`` applies them to the tables in a data directory. Nothing else in the
library depends on this package.

All operators share these conventions:

- Null text is treated as an empty string, and text is always processed in full.
- IDs may be duplicated or null. When selecting the smallest ID, nulls sort last.
- An output column overwrites any input column of the same name. No other column names can collide.
- Empty input produces an empty result with the usual output schema.
"""

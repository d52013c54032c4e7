"""Training corpus preparation: filtering, deduplication, mixing, tokenisation and search.

Nothing else in the library depends on this package. Its operators share these conventions:

- Text is never truncated. Null text is treated as empty, and malformed UTF-8 as U+FFFD.
- Operators that add columns overwrite existing columns of the same name and preserve the rest.
- Results are independent of row order and partitioning, so tasks are safe to retry.
- Empty input produces empty output with the usual schema.
"""

"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Null text is treated as an empty string. There is no length limit, and text is never truncated.
- Every input row is a document, even if its id is null or duplicated.
- Other columns are ignored or passed through. A column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

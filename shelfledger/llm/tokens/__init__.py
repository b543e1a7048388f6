"""Text tokenization and token id storage."""

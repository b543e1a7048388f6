"""Supply planning based on daily stock and sales, with each sale counted once."""

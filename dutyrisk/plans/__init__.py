"""Business jobs composed from the relational operators."""

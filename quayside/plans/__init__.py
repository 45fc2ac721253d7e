"""The shipping warehouse built from the generic operators."""

"""Column-level functions: parsing, normalisation, keys and text measures."""

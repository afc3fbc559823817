"""Training-data operators: packing, token files, near duplicates, search, mixing, sharding, quality and language."""

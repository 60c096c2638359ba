"""Training-data operators: deduplication, personal data, packing, tokens, archives, URL rules, extraction, quality."""

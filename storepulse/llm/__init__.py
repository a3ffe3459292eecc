"""Training-data operators: deduplication, tokenising, scoring, packing and search of documents."""

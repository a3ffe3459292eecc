"""Report writers and the reader for the keyed part files."""

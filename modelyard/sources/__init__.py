"""Readers and writers for tables with declared schemas, delimited text, array shards and versioned folders."""

"""Column functions for labels, dates, identifiers, shards and quoting."""

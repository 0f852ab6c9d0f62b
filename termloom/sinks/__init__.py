"""Writers for named text files, releases, reports and incrementally updated tables."""

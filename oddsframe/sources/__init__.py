"""Sources and sinks: typed reads of the raw feeds and writes of the
staged and published tables."""

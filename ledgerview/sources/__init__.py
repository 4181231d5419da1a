"""Sources and sinks: table reads, delivered extracts and storage layout."""

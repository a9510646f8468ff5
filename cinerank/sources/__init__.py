"""Sources and sinks: typed table scans, raw text import, JSON documents, snapshots."""

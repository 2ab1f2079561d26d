"""Sources and sinks: layer files, CSV drop files, the document store, the SQL catalog."""

"""Sources and sinks: declared schemas, table readers, CSV and JSON files."""

"""Sources and sinks: declared schemas, table scans, landing checks, layer loads and exports."""

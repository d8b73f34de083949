"""Sources and sinks: raw line files and their parsers, stored tables, versioned writes."""

"""Sources and sinks: declared-schema scans, JDBC, CSV id lists, XML, exports."""

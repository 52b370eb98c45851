"""Sources and sinks: table scans, landed-file readers and lake writes."""

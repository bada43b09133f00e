"""Sources and sinks: the lake's stored tables, landing CSV files and the lake layout."""

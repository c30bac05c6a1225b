"""Sources and sinks for data lake directories and catalog tables, with safe update helpers."""

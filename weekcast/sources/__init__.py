"""Sources and sinks: input tables, holiday pages, stored tables and models."""

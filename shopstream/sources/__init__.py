"""Sources and sinks: tables, CSV exports, the clean event table, summaries and JSON recommendation files."""

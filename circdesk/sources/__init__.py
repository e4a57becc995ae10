"""Sources and sinks: delivered activity lines, stored tables, reports and exports."""

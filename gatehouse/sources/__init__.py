"""Sources and sinks: input tables, landed CSV files and the warehouse folder."""

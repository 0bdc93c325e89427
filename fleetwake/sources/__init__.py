"""Sources and sinks: topics, input tables and output table layouts."""

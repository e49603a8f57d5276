"""Sources and sinks: topic archives, keyed text lines, topic writers."""

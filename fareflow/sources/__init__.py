"""Sources and sinks: files, the message topic, storage events, the warehouse."""

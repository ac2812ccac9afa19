"""Sources: the topic log (stream or batch), stored tables, and the HTTP API."""

"""Jobs that relay, ingest and monitor the raw message feeds."""

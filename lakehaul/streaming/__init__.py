"""Update lake tables from Structured Streaming with exactly-once semantics across restarts."""

"""Plan how to partition loads and compactions: date windows, split keys, key ranges and chunks."""

"""Turn text tables into language-model training data: filter, deduplicate, score, format, pack and shard."""

"""Reading the inputs and writing the results: tables, NDJSON files and shards, CSV."""

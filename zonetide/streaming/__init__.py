"""Incrementally update tables with Structured Streaming as source data arrives.

Reports can arrive years late, so no watermarks are used: late rows are never dropped, and state
grows with the number of keys. Results don't depend on batch sizes, arrival order or restarts.

A single-table stream has one state store per shuffle partition, and the count is fixed on its first
run. For large state, set `spark.sql.streaming.stateStore.providerClass` to the RocksDB provider.
Neither applies to the panel stream, which keeps all its state in Parquet tables next to the panel.
"""

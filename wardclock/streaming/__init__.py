"""Structured Streaming jobs that keep warehouse tables current as submissions and files arrive.

Corrections can arrive years late, so there are no watermarks and late data is never dropped. The best submission
per key and the ids used for deduplication are held on disk in Spark's RocksDB state store.
"""

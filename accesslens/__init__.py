"""accesslens: Spark jobs for web access logs.

Ingest JSON log messages into raw and curated Parquet tables, answer
look-back traffic questions, build five-minute endpoint and client
metrics, flag unusual clients with k-means, audit landed Parquet files and
generate synthetic traffic. The same column functions serve batch jobs and
Structured Streaming queries.
"""

__version__ = "0.1.0"

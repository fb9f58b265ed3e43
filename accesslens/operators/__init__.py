"""DataFrame-to-DataFrame operators: ingest, traffic, metrics, anomalies, files."""

"""Reading logs (batch, stream, Kafka layout) and writing outputs (logs, tables, idempotent batches)."""

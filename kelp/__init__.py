"""kelp: keyed event log processing on Apache Spark.

DataFrame operators for keyed event logs and changelog tables, in batch and in
Structured Streaming, plus ready-made jobs built from them: word counts, vote
tallies, users per current colour and account balances.

Layout:

- ``kelp.functions``  Column expressions (tokenizing, vote parsing, JSON fields).
- ``kelp.operators``  DataFrame -> DataFrame operators (dedupe, changelogs,
  skew-safe running aggregates, processors).
- ``kelp.sources``    Reading logs and writing outputs (files, Kafka layout,
  idempotent batch sinks).
- ``kelp.plans``      Batch jobs with the signature ``job(spark, source_dir)``.
- ``kelp.streaming``  Structured Streaming forms of the jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

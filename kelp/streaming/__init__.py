"""Structured Streaming forms of the jobs.

``kelp.streaming.jobs`` builds streaming queries from a streaming source and
publishes their results through idempotent batch sinks
(``kelp.sources.outputs``); ``kelp.streaming.state`` holds the keyed-state
operator for users per current colour.
"""

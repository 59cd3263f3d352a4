"""Structured Streaming jobs.

Each job takes a session, a source, a ``target`` directory and a :class:`~tailback.streaming.run.Schedule`,
and returns its stored output when it stops. When restarted with the same target and settings, a job
resumes from its checkpoint and processes any new data in its source.
"""

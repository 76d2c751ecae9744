"""Structured Streaming jobs over the files that arrive in the raw layer.

Each job stores its tables and checkpoint under ``output`` and resumes from them on restart. By
default, it processes all available data, stops and returns the current result; see
:class:`fareloom.streaming.runner.TriggerConfig` for running continuously.
"""

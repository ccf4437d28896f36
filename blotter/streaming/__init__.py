"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a folder and returns the running query.
When restarted on the same folder, it resumes without losing or duplicating rows. No job uses a
watermark, because incidents are reported months late and must still be counted. The ``stream_*``
functions run a job over all data currently in a table and return the stored result.
"""

"""Structured Streaming jobs.

Every ``start_*`` function takes streaming DataFrames, output folders and a checkpoint folder, and
returns the running query. Given a trigger interval ``every`` (such as ``"2 seconds"``), the job runs
until stopped; otherwise it processes the available input and terminates. When restarted from the same
checkpoint, it resumes without losing or duplicating output.
"""

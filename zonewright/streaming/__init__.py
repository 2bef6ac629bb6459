"""Structured Streaming jobs that incrementally process a table as new files arrive.

Each job takes a session and the data directory, processes all available input, and returns its persisted result.
Restarting with the same `output_dir` resumes from the checkpoint. Setting `every` to a trigger interval, such as
'1 minute', keeps the job running. Results are independent of batching, arrival order, redeliveries and restarts.
"""

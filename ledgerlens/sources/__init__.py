"""Readers and writers: typed table reads and the job's output layouts."""

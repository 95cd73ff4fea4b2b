"""Structured Streaming versions of the jobs that run as data arrives.

Each job takes a stream and an output folder, checkpoints to that folder, and returns the started
query. Watermarks are not used because records can arrive over a year late and must still be counted.
"""

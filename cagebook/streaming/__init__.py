"""Structured Streaming jobs that incrementally update stored tables from new edits and files.

They share the batch jobs' calling convention. Each call processes the input that has arrived since
the last call with the same output directory, and returns the stored table.
"""

"""Structured Streaming jobs over the landing tables.

Each job processes the data that has arrived since its last run and returns its result; with `follow=True` it runs
continuously. Orders can be corrected weeks later, so late data is always accepted and no job sets a watermark.
"""

"""Structured Streaming jobs over the transaction and request feeds.

Late data is always accepted, so no watermarks are used. Each job stores its checkpoint alongside
its output, and restarting with the same folder neither loses nor duplicates input.
"""

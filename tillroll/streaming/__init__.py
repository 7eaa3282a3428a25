"""Structured Streaming jobs.

Each job stores its checkpoint in the lake alongside its output and can restart without losing or
duplicating rows. None uses a watermark, because lines that arrive weeks late must still be counted.
"""

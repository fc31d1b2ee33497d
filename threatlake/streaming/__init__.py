"""Structured Streaming jobs that process files as they arrive in landing directories.

No job sets a watermark: state is retained indefinitely and late data is always processed.
"""

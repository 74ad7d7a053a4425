"""Batch jobs. Each reads an input path, writes under an output path and returns its main result.

Jobs fail rather than overwrite existing output.
"""

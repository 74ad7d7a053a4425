"""Readers and writers. Writers never overwrite or delete a caller-supplied path."""

"""Readers and writers: table folders, the item envelope, feeds."""

"""Structured Streaming jobs over landing folders: the sales report and the loader."""

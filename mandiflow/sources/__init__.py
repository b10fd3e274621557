"""Readers, the saved-page extractor and sinks."""

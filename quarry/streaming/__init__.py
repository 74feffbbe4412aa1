"""Structured Streaming loaders: uploads as a restartable file stream."""

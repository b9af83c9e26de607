"""Resumable Structured Streaming jobs that process all new files and then stop."""

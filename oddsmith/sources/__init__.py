"""Readers and writers for CSV directories, input tables and results that persist across restarts."""

"""Readers, parsers and writers of the jobs' input and output tables."""

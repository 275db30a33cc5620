"""Readers and writers for the sales database and a study's text files and stored tables."""

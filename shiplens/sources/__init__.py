"""Readers and writers: the project tables, CSV folders and the raw export feed."""

"""Readers and writers of the tables the jobs consume and produce."""

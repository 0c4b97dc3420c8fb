"""Readers and writers: input files, stored tables and scratch space."""

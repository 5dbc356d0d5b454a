"""Readers and writers: input tables, stored outputs, page files and exchange formats."""

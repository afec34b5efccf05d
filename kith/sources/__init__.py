"""Readers and writers: typed tables, raw text uploads, report layouts, write-once tables."""

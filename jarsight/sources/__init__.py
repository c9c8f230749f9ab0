"""Readers and writers: stored tables, CSV logs, CMP exports, sitemaps and sinks."""

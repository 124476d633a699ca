"""Readers and writers: input tables, the landing zone, partitioned tables and the catalog."""

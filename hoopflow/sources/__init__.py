"""Readers and writers: tables, bronze lines, the event topic, the catalog."""

"""Readers and writers: raw capture tables, landed JSON pages, report datasets, history."""

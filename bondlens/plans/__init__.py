"""Composed plans: the daily screen over every run date, and the jobs that write its outputs."""

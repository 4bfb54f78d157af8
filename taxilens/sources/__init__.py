"""Readers for the trip tables and sinks for the jobs' outputs."""

"""Structured Streaming jobs that keep episode state, the host snapshot and
the monitor's outputs current as rows arrive."""

"""Scheduled jobs. Each takes its inputs and output locations as arguments."""

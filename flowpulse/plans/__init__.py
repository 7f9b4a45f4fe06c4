"""Runnable jobs: read tables, call operators, write results."""

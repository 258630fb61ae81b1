"""Incremental jobs: tournament documents and page fetches processed as they arrive."""

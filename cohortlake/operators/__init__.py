"""Reusable relational operators shared by the jobs."""

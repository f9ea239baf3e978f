"""Utilities for scalable DataFrame query plans: staging, salted joins and distributed ranking."""

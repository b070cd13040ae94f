"""Readers for stored tables and landed uploads, and writers for results."""

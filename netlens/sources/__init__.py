"""Readers for the landed tables and the raw command captures."""

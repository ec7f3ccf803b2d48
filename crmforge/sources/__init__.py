"""Readers for raw exports and export folders."""

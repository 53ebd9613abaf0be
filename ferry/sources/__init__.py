"""Readers for the service's tables, payload files and converted output."""

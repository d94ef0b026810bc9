"""Readers and writers at the edges: tables, factors, pages, archives, the API."""

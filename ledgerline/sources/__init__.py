"""Readers for stored tables, filing corpora, web pages and document exports."""

"""Readers and writers with closed contracts: CSV exports, membership tables
and JSON metric reports."""

"""Readers for the input tables and raw text logs, and idempotent writers."""

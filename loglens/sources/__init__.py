"""Readers for landed line tables, raw text folders, feeds and archives."""

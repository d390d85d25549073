"""Readers: stored tables, delimited text, archives, workbooks, listing pages."""

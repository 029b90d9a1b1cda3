"""Readers and writers: export tables, documents, code lists and stored outputs."""

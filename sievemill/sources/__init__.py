"""Readers and writers: delimited files, documents, tables, databases and topics."""

"""Readers and writers: landed tables, CSV ledgers, JSON document files, chunked loads."""

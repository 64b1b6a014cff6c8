"""Schemas, readers and writers. All of the library's file system access lives here."""

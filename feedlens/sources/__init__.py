"""Readers: message topics, text files, databases, in-memory records, sockets."""

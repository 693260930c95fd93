"""Readers and writers: input tables, the event store, raw payloads and JDBC."""

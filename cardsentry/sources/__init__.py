"""Readers, declared schemas, validation and sinks."""

"""Readers and writers for the message log, the archive and the stored tables."""

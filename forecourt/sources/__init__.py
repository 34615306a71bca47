"""Readers and writers for raw feed files, the landing folder, the archive and the price store."""

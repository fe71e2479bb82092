"""Readers and writers for input tables, edge files, synset files and stored tables."""

"""Readers and writers for stored tables, bronze folders, training files, the broker and table replays."""

"""Readers and writers of raw files, snapshots and storage listings."""

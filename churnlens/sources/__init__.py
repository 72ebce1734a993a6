"""Readers and writers: raw and cleaned table layers, CSV exports, JSON metrics."""

"""Readers and writers: tiles, manifests, storage listings, text and run logs."""

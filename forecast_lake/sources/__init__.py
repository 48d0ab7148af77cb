"""Readers and writers: manifests, GeoJSON, the feed, archives, the store and the lake."""

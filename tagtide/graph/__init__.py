"""Hashtag co-occurrence graph: two distinct tags share an edge if they appear in the same status."""

"""Word associations based on adjacency or co-occurrence in headlines."""

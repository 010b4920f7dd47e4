"""Models trained on the friend graph, profiles and records."""

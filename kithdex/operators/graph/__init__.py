"""Analyses of the friendship graph, in which two users are friends if each lists the other."""

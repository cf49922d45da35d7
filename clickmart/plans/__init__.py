"""Composed jobs: from a data root to a mart, a gate report or a landed store."""

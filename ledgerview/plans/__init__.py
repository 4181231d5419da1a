"""Composed jobs: the current-state build, the profile and the pipeline runs."""

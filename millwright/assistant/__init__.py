"""Batch jobs for the plant assistant: classify operator questions, retrieve facts and generate answers."""

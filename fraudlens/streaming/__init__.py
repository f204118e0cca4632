"""Stateful fraud detection across micro-batches."""

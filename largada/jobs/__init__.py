"""Batch jobs that modify a store. Each job publishes its changes in a single commit."""

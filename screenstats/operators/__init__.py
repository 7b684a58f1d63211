"""Reusable Spark building blocks: shared-group pair counting and graph
iterations over person-title memberships."""

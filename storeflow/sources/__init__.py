"""Schemas, readers, writers and generated inputs."""

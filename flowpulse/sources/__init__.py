"""Readers and decoders for the tables and landed inputs."""

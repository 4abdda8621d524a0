"""Discover, ingest and audit the publisher's files and the population service's documents."""

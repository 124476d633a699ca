"""Ingest staged files into the landing zone: validation, manifests, audits and routing."""

"""Incremental table maintenance: apply late-arriving and corrected data with minimal rewrites."""

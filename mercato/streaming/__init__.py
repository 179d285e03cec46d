"""Structured Streaming jobs: landing streams into Bronze with a manifest, maintaining the
newest committed row per order, and keeping the revenue report current as loads commit."""

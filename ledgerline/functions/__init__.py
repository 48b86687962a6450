"""Column-level functions: calendar parts, ratios and labels, JSON payloads, statistics."""

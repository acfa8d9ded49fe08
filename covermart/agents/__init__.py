"""Agent analytics: tiers, rankings and sales relationships."""

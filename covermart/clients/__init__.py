"""Client analytics: identity, holdings, plan bundles and relationships."""

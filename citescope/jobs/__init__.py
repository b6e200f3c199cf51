"""Entry points that build tables and publish them to a warehouse."""

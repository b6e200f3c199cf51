"""Analyses of brands, prompts, citations and cited sites."""

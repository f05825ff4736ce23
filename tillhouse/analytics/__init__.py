"""Business reports built on the silver tables."""

"""End-to-end plans that compose operators and write curated tables."""

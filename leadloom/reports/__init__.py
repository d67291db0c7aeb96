"""Exact reports on posts, people, accounts and deliveries."""

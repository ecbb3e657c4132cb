"""Rewards programme memberships and their validity periods."""

"""Merchant spend attributed through contacts, and links between merchants that share contacts."""

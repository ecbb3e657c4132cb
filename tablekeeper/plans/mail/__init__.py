"""Sent emails and the template variables stored with them."""

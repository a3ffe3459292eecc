"""Reusable table steps shared by the analyses."""

"""Bulletin business logic as DataFrame transformations, independent of file paths and the system clock."""

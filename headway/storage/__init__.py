"""Storage layer for the tables that jobs write and maintain."""

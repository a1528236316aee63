"""Reusable relational building blocks: numbering, top-k, profiles, checks, neighbours within a key."""

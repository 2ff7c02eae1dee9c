"""Relational building blocks: size-checked lookups, latest-version picks,
iterative graph walks and validity-dated histories."""

"""Queries and jobs over the landed tables of one folder, composed from the operators."""

"""Relational building blocks shared by the models, loads and reports."""

"""Data sources and storage: schemas, input tables, warehouse tables and scratch space."""

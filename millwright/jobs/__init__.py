"""Batch jobs that maintain the warehouse. Each can be interrupted at any point and safely rerun."""

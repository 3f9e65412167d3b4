"""Batch jobs that publish tables. Each can be interrupted at any step and safely rerun."""

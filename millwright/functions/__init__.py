"""Column expressions and domain constants for plant time, machine states, sensor kinds and text."""

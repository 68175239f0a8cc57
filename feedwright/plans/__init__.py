"""End-to-end batch jobs: each ties a chain of operators to its inputs and destinations."""

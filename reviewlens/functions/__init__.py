"""Column expressions built only from native Spark functions.

Each helper returns a ``Column`` so callers can place it in any projection and
keep it inside whole-stage code generation.
"""

"""Structured Streaming jobs that keep the warehouse and its live metrics up to date.

Bronze rows may arrive out of order and arbitrarily late, so no job uses a watermark: precedence
comes from each row's load timestamp. Every sink is idempotent, so replaying a batch after a
restart has no effect.
"""

"""Structured Streaming jobs that update lake tables as flight records arrive.

Records can arrive months late and must not be dropped, so no job uses a watermark. Each job stores
its checkpoint inside its target table and resumes from it without losing or duplicating rows.
"""

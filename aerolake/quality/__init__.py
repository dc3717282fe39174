"""Data-quality checks.

Each check returns a report DataFrame, so all violations are reported together. With
``enforce=True``, it raises :class:`aerolake.errors.DataQualityError` if any are found.
"""

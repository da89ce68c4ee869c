"""PII detection and redaction with gradient-boosted trees over candidate spans, using only SQL functions.

``candidates`` generates spans and their features, ``boosting`` trains trees and evaluates them as a SQL expression,
``examples`` generates synthetic labelled training text, and ``detector`` combines them into a pipeline.
"""

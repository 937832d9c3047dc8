"""Detect and redact personal data (PII) using only built-in DataFrame functions."""

from spend_ledger.llm.pii.model import SpanModel, default_span_model, fit_span_model
from spend_ledger.llm.pii.redaction import find_personal_data, redact_personal_data

__all__ = [
    "SpanModel",
    "default_span_model",
    "find_personal_data",
    "fit_span_model",
    "redact_personal_data",
]

"""Main content extraction from web pages."""

from spend_ledger.llm.html.extraction import extract_main_text

__all__ = ["extract_main_text"]

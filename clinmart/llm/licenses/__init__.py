"""Detect license notices in text using ordered signature rules."""

from clinmart.llm.licenses.scan import scan_licenses
from clinmart.llm.licenses.signatures import (
    BASE_SIGNATURES,
    SIGNATURES,
    Priority,
    Signature,
)

__all__ = ["BASE_SIGNATURES", "SIGNATURES", "Priority", "Signature", "scan_licenses"]

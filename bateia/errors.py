"""Base exception for errors that abort a job."""


class BateiaError(Exception):
    """Raised when data or settings prevent a job from continuing. The message gives the reason."""

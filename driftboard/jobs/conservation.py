"""Row count reconciliation, used by jobs to verify that no rows are lost between steps."""


class CountMismatchError(RuntimeError):
    """Raised when an actual count differs from the expected count."""


def require_equal(description: str, expected: object, actual: object) -> None:
    """Raise ``CountMismatchError`` unless ``actual`` equals ``expected``."""
    if expected != actual:
        raise CountMismatchError(f"{description}: expected {expected}, found {actual}")

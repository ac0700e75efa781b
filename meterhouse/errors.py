"""Exceptions raised by meterhouse jobs."""


class MeterhouseError(Exception):
    """Base class for meterhouse errors. The CLI prints the message and exits with status 1."""


class InvalidMonth(MeterhouseError, ValueError):
    """A month argument is not of the form YYYY-MM."""


class MissingInput(MeterhouseError):
    """A required file, table or setting is missing."""


class NotAQuery(MeterhouseError):
    """A read-only session received a non-query statement, such as a write."""


class ConstraintViolation(MeterhouseError):
    """Rows violate the target table's key or not-null constraints."""


class ConcurrentChange(MeterhouseError):
    """A concurrent job committed to the warehouse first. The job is safe to retry."""


class NotConverged(MeterhouseError):
    """An iterative computation hit its iteration limit before converging within tolerance."""


class CheckFailure(MeterhouseError):
    """A blocking data quality check failed."""


class GateFailure(CheckFailure):
    """A quality gate found violations."""

    def __init__(self, gate: str, violations: int):
        super().__init__(f"{gate} failed with {violations} violation(s)")
        self.gate = gate
        self.violations = violations


class StageFailure(MeterhouseError):
    """A stage of the full refresh failed, so downstream stages did not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' stopped the refresh: {cause}")
        self.stage = stage
        self.cause = cause

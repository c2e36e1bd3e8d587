"""Exceptions that callers may want to handle separately."""


class NotSettledError(RuntimeError):
    """An algorithm hit its iteration limit before converging; no partial result is returned."""


class UnknownAirportError(ValueError):
    """The requested airport is not in the network."""

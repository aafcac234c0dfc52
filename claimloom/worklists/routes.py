"""Per-environment command routing: the sending user and the destination queues."""

from collections.abc import Mapping
from dataclasses import dataclass

from claimloom.plans.run import SERVICE_USER

XML_NAMESPACE = "urn:example:claims"


@dataclass(frozen=True)
class Route:
    """Routing settings for an environment: user, primary and batch queue hosts, and XML namespace."""

    user: str = SERVICE_USER
    primary: str = "primary"
    batch: str = ""
    namespace: str = XML_NAMESPACE

    def destination(self, bulk: bool) -> str:
        """Return the queue host for a command. Bulk work falls back to the primary host if no batch host is set."""
        return self.batch if bulk and self.batch else self.primary


ROUTES = {
    "production": Route(primary="primary", batch="batch"),
    "stage": Route(primary="stage-primary"),
}


def get_route(environment: str, routes: Mapping[str, Route] = ROUTES) -> Route:
    """Return the route for an environment, raising `ValueError` if the environment is unknown."""
    if environment not in routes:
        raise ValueError(
            f"Unknown environment {environment!r}; choose one of: {', '.join(sorted(routes))}."
        )
    return routes[environment]

"""The session of the other tests serves here too."""

from tests.conftest import spark  # the fixture is found by this name

__all__ = ["spark"]

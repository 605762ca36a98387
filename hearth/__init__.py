"""hearth: DataFrame operators and jobs for house listings, passenger manifests,
forum posts, stored web pages, weighted series and calendars, built on Spark."""

from hearth.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]

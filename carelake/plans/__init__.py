"""End-to-end jobs: mart build, export, refresh, replay and ad-hoc SQL."""

"""Runnable jobs: each reads the landed tables under a root folder and
returns its result DataFrame. Parameters default to a fixed run instant so
that repeated runs over the same tables give the same answer."""

# Run instant used when a caller passes none: mid-December 2026, inside the
# period the vendor loads cover.
DEFAULT_AS_OF = "2026-12-15 12:00:00"
# Provider whose status list is produced when a caller names none.
DEFAULT_PROVIDER = "Quarry Data Services"

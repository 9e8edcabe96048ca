"""Event-driven feed runs: decode trigger events, route them through the
feed catalog, produce and publish each feed, and record an outcome for
every request and feed."""

"""DataFrame-to-DataFrame operators: staging, dimensions, marts, checks and
analyses of sessions, traffic and audiences."""
